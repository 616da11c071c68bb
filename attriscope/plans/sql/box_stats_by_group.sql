-- Box-plot statistics of four measures by status and of leavers' notice days by department.
long AS (
    SELECT name AS measure, status AS grp, value
    FROM (UNPIVOT (SELECT c.status, s.age_raw AS age, c.job_satisfaction_score, s.intent AS intent_to_stay_12months,
                          c.market_salary_ratio
                   FROM cleaned c
                   JOIN (SELECT p.company_id, p.employee_id, p.intent, e.age::DOUBLE AS age_raw FROM scored p
                         JOIN current_emp e ON p.company_id = e.company_id AND p.employee_id = e.employee_id) s
                     ON c.company_id = s.company_id AND c.employee_id = s.employee_id)
          ON age, job_satisfaction_score, intent_to_stay_12months, market_salary_ratio INTO NAME name VALUE value)
    WHERE value IS NOT NULL AND NOT isnan(value)
    UNION ALL
    SELECT 'lead_time', department, lead_time::DOUBLE FROM scored WHERE status = 'Resigned' AND lead_time IS NOT NULL
),
q AS (
    SELECT measure, grp, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM long GROUP BY measure, grp
)
SELECT q.measure, q.grp AS group_value, count(*) AS n, q.q1, q.median, q.q3,
       min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1))
           AS outliers
FROM long l JOIN q ON l.measure = q.measure AND l.grp IS NOT DISTINCT FROM q.grp
GROUP BY q.measure, q.grp, q.q1, q.median, q.q3
