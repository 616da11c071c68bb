-- High, Medium and Low counts per company department.
SELECT company_id, department,
       count(*) FILTER (WHERE risk_category = 'High') AS high,
       count(*) FILTER (WHERE risk_category = 'Medium') AS medium,
       count(*) FILTER (WHERE risk_category = 'Low') AS low,
       count(*) AS total
FROM predictions GROUP BY company_id, department
