-- The whole plan ordered by days to start, then priority as text.
SELECT row_number() OVER (ORDER BY days_from_today, priority, company_id, position_id) AS order_no,
       company_id, position_id, priority, days_from_today::INTEGER AS days_from_today, start_hiring_date
FROM plan
