-- Hiring summary per company department with an urgency flag.
SELECT p.company_id, p.department, coalesce(h.headcount, 0) AS headcount,
       count(*) FILTER (WHERE p.hiring_type = 'Replacement') AS replacements,
       count(*) FILTER (WHERE p.hiring_type = 'Growth') AS growth_hires,
       count(*) AS total_positions,
       count(*) FILTER (WHERE p.priority = 'CRITICAL') AS critical,
       coalesce(any_value(r.growth_rate), 0.05) AS growth_rate,
       CASE WHEN count(*) FILTER (WHERE p.priority = 'CRITICAL') > 0 THEN 'URGENT' ELSE 'NORMAL' END AS status
FROM plan p
LEFT JOIN (SELECT company_id, department, count(*) AS headcount FROM scored WHERE status = 'Active'
           GROUP BY company_id, department) h
       ON p.company_id = h.company_id AND p.department IS NOT DISTINCT FROM h.department
LEFT JOIN rates r ON p.company_id = r.company_id AND p.department IS NOT DISTINCT FROM r.department
GROUP BY p.company_id, p.department, h.headcount
