-- Departments ranked by mean attrition risk, with cleaned satisfaction and salary ratio.
SELECT p.company_id, p.department, count(*) AS headcount,
       round_even(sum(round_even(p.attrition_probability * 1000, 0)) / count(*), 0) / 1000 AS mean_probability,
       round_even(sum(round_even(c.job_satisfaction_score * 1000000, 0))
                  / (count(c.job_satisfaction_score) * 1000.0::DOUBLE), 0) / 1000 AS mean_satisfaction,
       round_even(sum(round_even(c.mgr * 1000000, 0)) / (count(c.mgr) * 1000.0::DOUBLE), 0) / 1000
           AS mean_manager_rating,
       round_even(sum(round_even(c.market_salary_ratio * 1000000, 0))
                  / (count(c.market_salary_ratio) * 1000.0::DOUBLE), 0) / 1000 AS mean_salary_ratio,
       round_even(sum(p.predicted_notice_days) / (count(p.predicted_notice_days) * 0.001::DOUBLE), 0) / 1000
           AS mean_notice_days,
       row_number() OVER (PARTITION BY p.company_id ORDER BY avg(p.attrition_probability) DESC, p.department)::INTEGER
           AS risk_rank
FROM predictions p JOIN cleaned c ON p.company_id = c.company_id AND p.employee_id = c.employee_id
WHERE p.department IS NOT NULL
GROUP BY p.company_id, p.department
