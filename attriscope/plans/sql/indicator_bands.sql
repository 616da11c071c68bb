-- Red, amber or green bands of each active employee's key indicators.
bands AS (
    SELECT company_id, employee_id,
           CASE WHEN sat IS NULL THEN NULL WHEN sat < 5 THEN 'red' WHEN sat < 7 THEN 'amber' ELSE 'green' END
               AS satisfaction_band,
           CASE WHEN mgr IS NULL THEN NULL WHEN mgr < 5 THEN 'red' WHEN mgr < 7 THEN 'amber' ELSE 'green' END
               AS manager_band,
           CASE WHEN ratio IS NULL THEN NULL WHEN ratio < 0.8 THEN 'red' WHEN ratio < 0.9 THEN 'amber'
                ELSE 'green' END AS salary_band,
           CASE WHEN intent IS NULL THEN NULL WHEN intent < 4 THEN 'red' WHEN intent < 7 THEN 'amber'
                ELSE 'green' END AS intent_band,
           CASE WHEN engage IS NULL THEN NULL WHEN engage < 4 THEN 'red' WHEN engage < 7 THEN 'amber'
                ELSE 'green' END AS engagement_band
    FROM scored WHERE status = 'Active'
)
SELECT *, (coalesce((satisfaction_band = 'red')::INTEGER, 0) + coalesce((manager_band = 'red')::INTEGER, 0)
          + coalesce((salary_band = 'red')::INTEGER, 0) + coalesce((intent_band = 'red')::INTEGER, 0)
          + coalesce((engagement_band = 'red')::INTEGER, 0))::INTEGER AS red_count
FROM bands
