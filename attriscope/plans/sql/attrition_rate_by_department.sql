-- Attrition rates per company department, per company and overall.
SELECT CASE GROUPING(company_id, department) WHEN 0 THEN 'department' WHEN 1 THEN 'company' ELSE 'all' END
           AS level,
       company_id, department,
       count(*) FILTER (WHERE status = 'Active') AS active,
       count(*) FILTER (WHERE status = 'Resigned') AS resigned,
       CASE WHEN count(*) FILTER (WHERE status = 'Resigned') = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE status = 'Resigned'))::DOUBLE / count(*) * 100 END AS attrition_rate
FROM scored GROUP BY ROLLUP (company_id, department)
