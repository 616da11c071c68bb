-- Tier counts, shares and means per company.
SELECT company_id, count(*) AS employees,
       count(*) FILTER (WHERE risk_category = 'High') AS high,
       count(*) FILTER (WHERE risk_category = 'Medium') AS medium,
       count(*) FILTER (WHERE risk_category = 'Low') AS low,
       (count(*) FILTER (WHERE risk_category = 'High'))::DOUBLE / count(*) * 100 AS high_pct,
       (count(*) FILTER (WHERE risk_category = 'Medium'))::DOUBLE / count(*) * 100 AS medium_pct,
       (count(*) FILTER (WHERE risk_category = 'Low'))::DOUBLE / count(*) * 100 AS low_pct,
       round_even(sum(round_even(attrition_probability * 1000, 0)) / count(*), 0) / 1000 AS mean_probability,
       round_even(avg(predicted_notice_days) * 10, 0) / 10 AS mean_notice_days,
       count(*) FILTER (WHERE risk_category = 'High' AND lead_time_days <= 60) AS urgent_high
FROM predictions GROUP BY company_id
