-- Latest cash flow per company and the cash status it implies.
latest AS (
    SELECT company_id, arg_max(cash_flow, (regexp_replace(month, '^\s+|\s+$', '', 'g'), seq)) AS cash
    FROM financial_monthly WHERE cash_flow IS NOT NULL AND NOT isnan(cash_flow) GROUP BY company_id
)
SELECT c.company_id, coalesce(l.cash, 1500000.0) AS latest_cash_flow,
       CASE WHEN l.cash IS NULL THEN 'MODERATE' WHEN l.cash > 1000000 THEN 'HEALTHY'
            WHEN l.cash > 500000 THEN 'MODERATE' ELSE 'TIGHT' END AS cash_status,
       NOT (l.cash IS NOT NULL AND l.cash <= 500000) AS can_afford_premium
FROM companies c LEFT JOIN latest l ON c.company_id = l.company_id
