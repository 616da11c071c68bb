-- Exact match on 'emp_00000004' first, else the first case-insensitive partial match.
SELECT company_id, employee_id, employee_id = 'emp_00000004' AS exact_match
FROM current_emp
WHERE contains(lower(employee_id), 'emp_00000004') OR employee_id = 'emp_00000004'
ORDER BY exact_match DESC, company_id, employee_id
LIMIT 1
