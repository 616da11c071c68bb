-- Leavers by risk tier among those active on 2025-07-01, scored on what was known then.
latest AS (
    SELECT company_id, regexp_replace(employee_id, '^\s+|\s+$', '', 'g') AS employee_id, extract_ts,
           lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS outcome
    FROM main.employee_records
    QUALIFY row_number() OVER (PARTITION BY company_id, regexp_replace(employee_id, '^\s+|\s+$', '', 'g')
                               ORDER BY extract_ts DESC, received_at DESC, record_id DESC) = 1
),
tested AS (
    SELECT CASE WHEN risk_score >= 0.7 THEN 'High' WHEN risk_score >= 0.4 THEN 'Medium' ELSE 'Low' END AS tier, outcome
    FROM scored s JOIN latest l ON s.company_id = l.company_id AND s.employee_id = l.employee_id
    WHERE s.status = 'Active' AND l.extract_ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND outcome IN ('active', 'resigned')
)
SELECT risk_category, count(tier) AS employees, count(*) FILTER (WHERE outcome = 'resigned') AS leavers,
       count(*) FILTER (WHERE outcome = 'resigned') / nullif(count(tier), 0)::DOUBLE * 100 AS leave_rate_pct
FROM (VALUES ('High'), ('Medium'), ('Low')) AS t(risk_category) LEFT JOIN tested ON tier = risk_category
GROUP BY risk_category
