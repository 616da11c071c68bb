-- Twelve-value trends of revenue, cash, R&D, market share and margin, risk adjusted.
long AS (
    SELECT company_id, regexp_replace(month, '^\s+|\s+$', '', 'g') AS m, seq, name, value
    FROM (UNPIVOT (SELECT company_id, month, seq, revenue, market_share, profit_margin FROM business_monthly)
          ON revenue, market_share, profit_margin INTO NAME name VALUE value)
    WHERE value IS NOT NULL AND NOT isnan(value)
    UNION ALL
    SELECT company_id, regexp_replace(month, '^\s+|\s+$', '', 'g') AS m, seq, name, value
    FROM (UNPIVOT (SELECT company_id, month, seq, cash_flow, rd_investment FROM financial_monthly)
          ON cash_flow, rd_investment INTO NAME name VALUE value)
    WHERE value IS NOT NULL AND NOT isnan(value)
),
recent AS (SELECT *, row_number() OVER (PARTITION BY company_id, name ORDER BY m DESC, seq DESC) AS back FROM long),
ends AS (
    SELECT company_id, name, arg_max(value, back) AS f, arg_min(value, back) AS l
    FROM recent WHERE back <= 12 GROUP BY company_id, name
),
wide AS (
    SELECT b.company_id,
           max(CASE WHEN name = 'revenue' THEN f END) AS rev_f, max(CASE WHEN name = 'revenue' THEN l END) AS rev_l,
           max(CASE WHEN name = 'cash_flow' THEN f END) AS cash_f, max(CASE WHEN name = 'cash_flow' THEN l END) AS cash_l,
           max(CASE WHEN name = 'rd_investment' THEN f END) AS rd_f,
           max(CASE WHEN name = 'rd_investment' THEN l END) AS rd_l,
           max(CASE WHEN name = 'market_share' THEN f END) AS ms_f,
           max(CASE WHEN name = 'market_share' THEN l END) AS ms_l,
           max(CASE WHEN name = 'profit_margin' THEN f END) AS pm_f,
           max(CASE WHEN name = 'profit_margin' THEN l END) AS pm_l
    FROM (SELECT DISTINCT company_id FROM business_monthly
          INTERSECT SELECT DISTINCT company_id FROM financial_monthly) b
    LEFT JOIN ends e ON b.company_id = e.company_id
    GROUP BY b.company_id
),
growth AS (
    SELECT company_id,
           CASE WHEN rev_f <> 0 THEN rev_l / rev_f - 1 END AS simple_growth,
           CASE WHEN cash_f = 0 THEN 0.0 ELSE (cash_l - cash_f) / abs(cash_f) END AS cash_growth,
           CASE WHEN rd_f <> 0 THEN rd_l / rd_f - 1 END AS rd_growth,
           ms_l - ms_f AS share_change, pm_l - pm_f AS margin_change
    FROM wide
),
weighted AS (
    SELECT *, 0.35::DOUBLE * simple_growth + 0.25::DOUBLE * cash_growth + 0.25::DOUBLE * rd_growth
              + 0.10::DOUBLE * share_change + 0.05::DOUBLE * margin_change AS weighted_growth
    FROM growth
)
SELECT w.company_id, simple_growth, cash_growth, rd_growth, share_change, margin_change, weighted_growth,
       weighted_growth * CASE h.financial_risk WHEN 'Low' THEN 1.0 WHEN 'Medium' THEN 0.85 WHEN 'High' THEN 0.7
                              END::DOUBLE AS adjusted_growth
FROM weighted w LEFT JOIN health h ON w.company_id = h.company_id
