-- Each at-risk employee with their replacement position, if any.
SELECT q.company_id, q.employee_id, q.risk_category, q.departure_date, p.priority, p.start_hiring_date,
       p.days_from_today::INTEGER AS days_from_today
FROM predictions q
LEFT JOIN plan p ON q.company_id = p.company_id AND q.employee_id = p.position_id
WHERE q.risk_category IN ('High', 'Medium')
