-- One row per company and month, restatements applied, empty months included.
WITH delivered AS (
    SELECT company_id, regexp_replace(month, '^\s+|\s+$', '', 'g') AS m, seq, true AS business, revenue, employee_count,
           NULL::DOUBLE AS cash_flow, NULL::DOUBLE AS working_capital
    FROM business_monthly
    UNION ALL
    SELECT company_id, regexp_replace(month, '^\s+|\s+$', '', 'g'), seq, false, NULL, NULL, cash_flow, working_capital
    FROM financial_monthly
),
valid AS (
    SELECT *, (m || '-01')::DATE AS month FROM delivered
    WHERE regexp_full_match(m, '[0-9]{4}-(0[1-9]|1[0-2])') AND NOT starts_with(m, '0000')
),
newest AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY company_id, month, business ORDER BY seq DESC) = 1
),
spine AS (
    SELECT company_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM valid GROUP BY company_id
),
counts AS (SELECT company_id, month, count(*) AS n FROM valid GROUP BY company_id, month)
SELECT s.company_id, s.month, b.revenue, b.employee_count, f.cash_flow, f.working_capital,
       b.company_id IS NOT NULL AS has_business, f.company_id IS NOT NULL AS has_financial,
       coalesce(n, 0) - (b.company_id IS NOT NULL)::INT - (f.company_id IS NOT NULL)::INT AS replaced_rows
FROM spine s
LEFT JOIN (SELECT * FROM newest WHERE business) b ON s.company_id = b.company_id AND s.month = b.month
LEFT JOIN (SELECT * FROM newest WHERE NOT business) f ON s.company_id = f.company_id AND s.month = f.month
LEFT JOIN counts c ON s.company_id = c.company_id AND s.month = c.month
