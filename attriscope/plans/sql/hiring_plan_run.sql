-- Replacement and growth positions with the department growth rate attached.
SELECT p.company_id, p.position_id, p.department, p.hiring_type, p.priority, p.attrition_probability,
       p.departure_date, p.lead_time_days::INTEGER AS lead_time_days, p.start_hiring_date,
       p.days_from_today::INTEGER AS days_from_today, p.action_status, r.growth_rate AS dept_growth_rate
FROM plan p LEFT JOIN rates r ON p.company_id = r.company_id AND p.department = r.department
