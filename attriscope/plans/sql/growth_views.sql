-- Shared common table expressions (DuckDB) of the growth plan: department
-- performance, business signals, multipliers and the department hiring plan.
performance AS (
    SELECT company_id, department, count(*) AS headcount, avg(perf) AS mean_rating,
           avg(job_satisfaction_score) AS mean_satisfaction,
           (count(*) FILTER (WHERE days_since_last_promotion < 365))::DOUBLE / count(*) AS promotion_rate
    FROM cleaned WHERE status = 'Active' AND department IS NOT NULL GROUP BY company_id, department
),
scored_performance AS (
    SELECT *, 0.5::DOUBLE * mean_rating / 5 + 0.3::DOUBLE * mean_satisfaction / 10
              + 0.2::DOUBLE * least(promotion_rate, 0.3::DOUBLE) AS performance_score
    FROM performance
),
signal_long AS (
    SELECT company_id, regexp_replace(month, '^\s+|\s+$', '', 'g') AS m, seq, name, value
    FROM (UNPIVOT (SELECT company_id, month, seq, market_share, customer_acquisition::DOUBLE AS customer_acquisition,
                          profit_margin, revenue FROM business_monthly)
          ON market_share, customer_acquisition, profit_margin, revenue INTO NAME name VALUE value)
    WHERE value IS NOT NULL AND NOT isnan(value)
    UNION ALL
    SELECT company_id, regexp_replace(month, '^\s+|\s+$', '', 'g'), seq, 'rd_investment', rd_investment
    FROM financial_monthly WHERE rd_investment IS NOT NULL AND NOT isnan(rd_investment)
),
signal_recent AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, name ORDER BY m DESC, seq DESC) AS back FROM signal_long
),
signal_ends AS (
    SELECT company_id, name,
           arg_max(value, back) FILTER (WHERE back <= 6) AS f6, arg_min(value, back) FILTER (WHERE back <= 6) AS l6,
           arg_max(value, back) FILTER (WHERE back <= 12) AS f12,
           arg_min(value, back) FILTER (WHERE back <= 12) AS l12
    FROM signal_recent GROUP BY company_id, name
),
signals AS (
    SELECT s.company_id, any_value(h.financial_risk) AS financial_risk,
           max(CASE WHEN name = 'rd_investment' AND f6 <> 0 THEN l6 / f6 - 1 END) AS rd_growth_6,
           max(CASE WHEN name = 'revenue' AND f12 <> 0 THEN l12 / f12 - 1 END) AS revenue_growth_12,
           bool_or(CASE WHEN name = 'market_share' THEN l6 < f6 END) AS share_fell,
           bool_or(CASE WHEN name = 'customer_acquisition' THEN l6 < f6 END) AS acquisition_fell,
           max(CASE WHEN name = 'profit_margin' THEN f6 - l6 END) AS margin_drop
    FROM (SELECT company_id FROM business_monthly UNION SELECT company_id FROM financial_monthly) s
    LEFT JOIN signal_ends e ON s.company_id = e.company_id
    LEFT JOIN health h ON s.company_id = h.company_id
    GROUP BY s.company_id
),
factors AS (
    SELECT p.company_id, p.department, p.headcount, p.performance_score,
           (CASE WHEN p.performance_score < 0.6 THEN 1.3 WHEN p.performance_score > 0.8 THEN 0.9 ELSE 1.0 END)::DOUBLE
               AS factor_a,
           (CASE WHEN p.department = 'Engineering' THEN
                     CASE WHEN s.rd_growth_6 > 0.15 THEN 1.4 WHEN s.rd_growth_6 > 0.05 THEN 1.2 ELSE 1.0 END
                 WHEN p.department = 'Sales' THEN
                     CASE WHEN coalesce(s.revenue_growth_12 < 0.03, false) OR coalesce(s.share_fell, false)
                          THEN 1.5 ELSE 1.0 END
                 WHEN p.department = 'Marketing' THEN
                     CASE WHEN coalesce(s.financial_risk = 'High', false) THEN 0.7
                          WHEN coalesce(s.acquisition_fell, false) THEN 1.2 ELSE 1.0 END
                 WHEN p.department = 'Operations' THEN CASE WHEN s.margin_drop > 0.02 THEN 1.3 ELSE 1.0 END
                 ELSE CASE WHEN coalesce(s.financial_risk = 'High', false) THEN 0.8 ELSE 1.0 END END)::DOUBLE
               AS factor_b
    FROM scored_performance p LEFT JOIN signals s ON p.company_id = s.company_id
),
multipliers AS (
    SELECT *, least(2.0::DOUBLE, factor_a * factor_b) AS multiplier FROM factors
),
banded AS (
    SELECT *, CASE WHEN multiplier > 1.4 THEN 'CRITICAL' WHEN multiplier > 1.1 THEN 'HIGH'
                   WHEN multiplier < 0.9 THEN 'LOW' ELSE 'NORMAL' END AS band
    FROM multipliers
),
department_plan AS (
    SELECT m.company_id, m.department, m.headcount AS current_size, m.performance_score,
           f.adjusted_growth * m.multiplier AS growth_rate_used, m.multiplier, m.band,
           trunc(m.headcount * f.simple_growth)::BIGINT AS simple_growth_hires,
           greatest(0, trunc(m.headcount * (f.adjusted_growth * m.multiplier))::BIGINT) AS growth_hires,
           coalesce(p.annual_cost_per_hire, 55000.0) AS annual_cost
    FROM banded m JOIN forecast f ON m.company_id = f.company_id
    LEFT JOIN department_policy p ON m.department = p.department
),
growth_plan AS (
    SELECT company_id, department, current_size, performance_score, growth_rate_used, multiplier,
           simple_growth_hires, growth_hires, growth_hires * annual_cost / 12.0::DOUBLE AS monthly_cost,
           CASE band WHEN 'CRITICAL' THEN 'Critical need: strong business signal and performance gap'
                     WHEN 'HIGH' THEN 'High need: business signals support extra hiring'
                     WHEN 'NORMAL' THEN 'Normal growth in line with the company forecast'
                     ELSE 'Low priority: hold hiring below the forecast' END AS justification
    FROM department_plan WHERE growth_hires > 0
)
