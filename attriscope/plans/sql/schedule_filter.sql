-- Engineering replacements whose action falls 8 to 30 days out.
SELECT company_id, employee_id, department, days_until_action, 'This Month' AS urgency
FROM schedule WHERE department = 'Engineering' AND days_until_action BETWEEN 8 AND 30
