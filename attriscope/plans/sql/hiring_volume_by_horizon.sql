-- Positions per company, right-closed start horizon and hiring type.
SELECT company_id,
       CASE WHEN days_from_today <= 0 THEN 'Overdue or today' WHEN days_from_today <= 7 THEN 'Within 7 days'
            WHEN days_from_today <= 30 THEN 'Within 30 days' WHEN days_from_today <= 90 THEN 'Within 90 days'
            ELSE 'Later' END AS horizon,
       hiring_type, count(*) AS positions
FROM plan GROUP BY ALL
