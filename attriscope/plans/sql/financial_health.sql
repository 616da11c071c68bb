-- Six-row trends of cash, leverage, return on equity and working capital.
long AS (
    SELECT company_id, regexp_replace(month, '^\s+|\s+$', '', 'g') AS m, seq, name, value
    FROM (UNPIVOT financial_monthly ON cash_flow, working_capital, debt_to_equity_ratio, roe
          INTO NAME name VALUE value)
    WHERE value IS NOT NULL AND NOT isnan(value)
),
recent AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, name ORDER BY m DESC, seq DESC) AS back FROM long
),
ends AS (
    SELECT company_id, name, arg_max(value, back) AS first_v, arg_min(value, back) AS last_v, avg(value) AS mean_v
    FROM recent WHERE back <= 6 GROUP BY company_id, name
),
wide AS (
    SELECT f.company_id,
           coalesce(max(CASE WHEN name = 'cash_flow' THEN last_v > first_v END), false) AS cash_rose,
           coalesce(max(CASE WHEN name = 'working_capital' THEN last_v > first_v END), false) AS wc_rose,
           max(CASE WHEN name = 'debt_to_equity_ratio' THEN mean_v END) AS debt,
           max(CASE WHEN name = 'roe' THEN mean_v END) AS roe
    FROM (SELECT DISTINCT company_id FROM financial_monthly) f LEFT JOIN ends e ON f.company_id = e.company_id
    GROUP BY f.company_id
),
factors AS (
    SELECT company_id, cash_rose, wc_rose,
           CASE WHEN debt < 0.3 THEN 1.0 WHEN debt < 0.6 THEN 0.7 WHEN debt < 1.0 THEN 0.4 ELSE 0.0 END::DOUBLE
               AS debt_factor,
           CASE WHEN roe > 0.15 THEN 1.0 WHEN roe > 0.10 THEN 0.8 WHEN roe > 0.05 THEN 0.5 ELSE 0.0 END::DOUBLE
               AS profit_factor
    FROM wide
),
scored AS (
    SELECT *, (0.3::DOUBLE * cash_rose::INTEGER + 0.3::DOUBLE * debt_factor + 0.3::DOUBLE * profit_factor
               + 0.1::DOUBLE * wc_rose::INTEGER) * 100.0::DOUBLE AS health_score
    FROM factors
)
SELECT company_id, cash_rose, debt_factor, profit_factor, wc_rose, health_score,
       CASE WHEN health_score >= 75 THEN 'Low' WHEN health_score >= 50 THEN 'Medium' ELSE 'High' END
           AS financial_risk
FROM scored
