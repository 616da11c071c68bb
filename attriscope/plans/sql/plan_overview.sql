-- One overview row per company plan.
SELECT company_id, count(*) AS positions,
       count(*) FILTER (WHERE hiring_type = 'Replacement') AS replacements,
       count(*) FILTER (WHERE hiring_type = 'Growth') AS growth,
       count(*) FILTER (WHERE priority = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE priority = 'HIGH') AS high,
       count(*) FILTER (WHERE priority = 'NORMAL') AS normal,
       count(*) FILTER (WHERE priority = 'LOW') AS low,
       count(*) FILTER (WHERE days_from_today <= 0) AS immediate,
       round_even(avg(predicted_notice_days) FILTER (WHERE hiring_type = 'Replacement') * 10, 0) / 10
           AS mean_notice,
       min(predicted_notice_days) FILTER (WHERE hiring_type = 'Replacement')::INTEGER AS min_notice,
       max(predicted_notice_days) FILTER (WHERE hiring_type = 'Replacement')::INTEGER AS max_notice,
       count(*) FILTER (WHERE hiring_type = 'Replacement' AND predicted_notice_days <= 21) AS short_notice,
       count(*) FILTER (WHERE hiring_type = 'Replacement' AND predicted_notice_days > 60) AS long_notice
FROM plan GROUP BY company_id
