-- One replacement position per High or Medium risk employee.
SELECT company_id, position_id, department, hiring_type, priority, attrition_probability, departure_date,
       lead_time_days::INTEGER AS lead_time_days, start_hiring_date, days_from_today::INTEGER AS days_from_today,
       CASE WHEN days_from_today <= 0 THEN 'START IMMEDIATELY'
            ELSE 'Start in ' || days_from_today::VARCHAR || ' days' END AS action_status
FROM replacements
