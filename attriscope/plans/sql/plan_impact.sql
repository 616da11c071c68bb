-- Recruiting cost, time to fill and risk mitigation per company plan.
SELECT company_id, count(*) AS positions, count(*) * 5000 AS recruiting_cost,
       round_even(avg(lead_time_days) * 10, 0) / 10 AS mean_time_to_fill,
       round_even((count(*) FILTER (WHERE priority IS NULL OR priority NOT IN ('CRITICAL', 'HIGH')))::DOUBLE
                  / count(*) * 100 * 10, 0) / 10 AS mitigation_score,
       round_even((count(*) FILTER (WHERE departure_date IS NOT NULL))::DOUBLE / count(*) * 100 * 10, 0) / 10
           AS dated_pct
FROM plan GROUP BY company_id
