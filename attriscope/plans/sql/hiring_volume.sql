-- Positions per company, start month and hiring type.
SELECT company_id, date_trunc('month', start_hiring_date)::DATE AS start_month, hiring_type, count(*) AS positions
FROM plan GROUP BY ALL
