-- Monthly hiring budget from six-row means of cash flow and working capital.
long AS (
    SELECT company_id, regexp_replace(month, '^\s+|\s+$', '', 'g') AS m, seq, name, value
    FROM (UNPIVOT financial_monthly ON cash_flow, working_capital INTO NAME name VALUE value)
    WHERE value IS NOT NULL AND NOT isnan(value)
),
recent AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, name ORDER BY m DESC, seq DESC) AS back FROM long
),
means AS (
    SELECT f.company_id,
           avg(CASE WHEN name = 'cash_flow' THEN value END) AS mean_cash_flow,
           avg(CASE WHEN name = 'working_capital' THEN value END) AS mean_working_capital
    FROM (SELECT DISTINCT company_id FROM financial_monthly) f
    LEFT JOIN (SELECT * FROM recent WHERE back <= 6) r ON f.company_id = r.company_id
    GROUP BY f.company_id
),
budgets AS (
    SELECT *, coalesce(mean_cash_flow > 0 AND mean_working_capital > 0, false) AS both_positive,
           0.12::DOUBLE * mean_cash_flow AS base
    FROM means
),
final AS (
    SELECT *, CASE WHEN both_positive THEN base + least(0.02::DOUBLE * mean_working_capital, 0.5::DOUBLE * base)
                   ELSE greatest(0.0, coalesce(0.05::DOUBLE * mean_cash_flow, 0.0)) END AS budget
    FROM budgets
)
SELECT company_id, mean_cash_flow, mean_working_capital, budget,
       CASE WHEN both_positive THEN CASE WHEN budget > 1.3::DOUBLE * base THEN 'STRONG' ELSE 'GOOD' END
            WHEN budget > 0 THEN 'LIMITED' ELSE 'TIGHT' END AS budget_status
FROM final
