-- At-risk employees per company, right-closed departure horizon and tier, zeros included.
companies_at_risk AS (SELECT DISTINCT company_id FROM predictions WHERE risk_category IN ('High', 'Medium')),
cells AS (
    SELECT c.company_id, h.horizon, t.risk_category
    FROM companies_at_risk c,
         (VALUES ('0-60'), ('60-120'), ('120-180'), ('180-365'), ('365+')) h(horizon),
         (VALUES ('High'), ('Medium')) t(risk_category)
),
counted AS (
    SELECT company_id, risk_category,
           CASE WHEN lead_time_days <= 60 THEN '0-60' WHEN lead_time_days <= 120 THEN '60-120'
                WHEN lead_time_days <= 180 THEN '120-180' WHEN lead_time_days <= 365 THEN '180-365'
                ELSE '365+' END AS horizon, count(*) AS n
    FROM predictions WHERE risk_category IN ('High', 'Medium') AND lead_time_days > 0 GROUP BY ALL
)
SELECT c.company_id, c.horizon, c.risk_category, coalesce(n.n, 0) AS employees
FROM cells c LEFT JOIN counted n
       ON c.company_id = n.company_id AND c.horizon = n.horizon AND c.risk_category = n.risk_category
