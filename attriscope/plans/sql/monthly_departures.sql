-- Expected departures per company and calendar month.
SELECT company_id, strftime(departure_date, '%Y-%m') AS departure_month, count(*) AS departures
FROM predictions WHERE departure_date IS NOT NULL GROUP BY ALL
