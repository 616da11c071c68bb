-- Mean cleaned satisfaction of low-risk minus high-risk employees per company.
SELECT p.company_id,
       count(*) FILTER (WHERE p.risk_category = 'Low') AS low_n,
       count(*) FILTER (WHERE p.risk_category = 'High') AS high_n,
       avg(c.job_satisfaction_score) FILTER (WHERE p.risk_category = 'Low') AS low_mean,
       avg(c.job_satisfaction_score) FILTER (WHERE p.risk_category = 'High') AS high_mean,
       avg(c.job_satisfaction_score) FILTER (WHERE p.risk_category = 'Low')
         - avg(c.job_satisfaction_score) FILTER (WHERE p.risk_category = 'High') AS gap
FROM predictions p JOIN cleaned c ON p.company_id = c.company_id AND p.employee_id = c.employee_id
GROUP BY p.company_id
