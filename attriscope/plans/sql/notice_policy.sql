-- Notice type and standard notice days of every cleaned employee.
SELECT company_id, employee_id, notice_type,
       CASE notice_type WHEN 'Executive' THEN 90 WHEN 'Senior' THEN 60 WHEN 'Professional' THEN 30
            ELSE 14 END AS notice_days
FROM scored
