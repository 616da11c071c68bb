-- Engineering positions starting within a quarter, overdue ones included.
SELECT company_id, position_id, department, hiring_type, priority, days_from_today::INTEGER AS days_from_today
FROM plan WHERE department = 'Engineering' AND days_from_today <= 90
