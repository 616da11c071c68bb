-- The first two risk factors that fire for each active employee, in priority order.
fired AS (
    SELECT company_id, employee_id, list_filter([
               CASE WHEN intent < 4 THEN 'Low retention intent' END,
               CASE WHEN sat < 5 THEN 'Low job satisfaction' WHEN sat < 6.5 THEN 'Moderate job satisfaction' END,
               CASE WHEN ratio < 0.8 THEN 'Below market salary' WHEN ratio < 0.9 THEN 'Slightly underpaid' END,
               CASE WHEN mgr < 5 THEN 'Poor manager relationship' WHEN mgr < 6.5 THEN 'Manager relationship issues'
                    END,
               CASE WHEN promo_days / 30.0::DOUBLE > 36 THEN 'Career stagnation'
                    WHEN promo_days / 30.0::DOUBLE > 24 THEN 'Limited career growth' END,
               CASE WHEN engage < 5 THEN 'Low engagement' WHEN engage < 6.5 THEN 'Moderate engagement' END,
               CASE WHEN applications > 3 THEN 'High internal job search'
                    WHEN applications > 1 THEN 'Internal job search activity' END], lambda x: x IS NOT NULL) AS f
    FROM scored WHERE status = 'Active'
)
SELECT company_id, employee_id,
       CASE WHEN len(f) >= 2 THEN f[1] || ', ' || f[2] WHEN len(f) = 1 THEN f[1] || ', Multiple factors'
            ELSE 'Multiple combined factors' END AS risk_factors,
       len(f)::INTEGER AS factor_count
FROM fired
