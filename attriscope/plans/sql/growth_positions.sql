-- Growth positions spread over the coming six months.
SELECT company_id, position_id, department, hiring_type, priority, attrition_probability, departure_date,
       lead_time_days::INTEGER AS lead_time_days, start_hiring_date, days_from_today,
       'Start in ' || days_from_today::VARCHAR || ' days' AS action_status
FROM growth
