-- Box-plot statistics of satisfaction, salary ratio and predicted notice by risk tier.
long AS (
    SELECT measure, risk_category, value
    FROM (UNPIVOT (SELECT p.risk_category, c.job_satisfaction_score, c.market_salary_ratio,
                          p.predicted_notice_days::DOUBLE AS predicted_notice_days
                   FROM predictions p JOIN cleaned c ON p.company_id = c.company_id AND p.employee_id = c.employee_id)
          ON job_satisfaction_score, market_salary_ratio, predicted_notice_days INTO NAME measure VALUE value)
    WHERE NOT isnan(value)
),
q AS (
    SELECT measure, risk_category, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM long GROUP BY measure, risk_category
)
SELECT measure, risk_category, count(*) AS n, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM long JOIN q USING (measure, risk_category)
GROUP BY measure, risk_category, q1, median, q3
