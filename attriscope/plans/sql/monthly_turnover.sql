-- Headcount, joiners, leavers and turnover rate of each company for every month of 2025.
stays AS (
    SELECT company_id, joining_date AS started,
           CASE WHEN status = 'Resigned' THEN coalesce(last_working_day, resignation_date) END AS ended
    FROM cleaned
    WHERE joining_date IS NOT NULL
      AND (status = 'Active' OR coalesce(last_working_day, resignation_date) >= joining_date)
),
months AS (
    SELECT company_id, month::DATE AS month, (month + INTERVAL 1 MONTH)::DATE AS next_month
    FROM (SELECT DISTINCT company_id FROM cleaned),
         generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS g(month)
),
counted AS (
    SELECT m.company_id, m.month,
           count(*) FILTER (WHERE started < month AND (ended IS NULL OR ended >= month)) AS opening_headcount,
           count(*) FILTER (WHERE started >= month AND started < next_month) AS joiners,
           count(*) FILTER (WHERE ended >= month AND ended < next_month) AS leavers
    FROM months m LEFT JOIN stays s ON m.company_id = s.company_id
    GROUP BY m.company_id, m.month
)
SELECT company_id, month, opening_headcount, joiners, leavers, opening_headcount + joiners - leavers AS closing_headcount,
       CASE WHEN 2 * opening_headcount + joiners - leavers > 0
            THEN leavers / ((2 * opening_headcount + joiners - leavers) / 2.0::DOUBLE) * 100 END AS turnover_pct
FROM counted
