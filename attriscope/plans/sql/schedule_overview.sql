-- Zero-gap schedule summary per company.
SELECT company_id, count(*) AS positions,
       count(*) FILTER (WHERE days_until_action <= 0) AS due_now,
       count(*) FILTER (WHERE days_until_action BETWEEN 1 AND 7) AS due_week,
       count(*) FILTER (WHERE days_until_action <= 30) AS due_month,
       count(*) FILTER (WHERE days_until_action > 30) AS due_later,
       count(*) FILTER (WHERE resource_gap_days = 0) AS zero_gap_count,
       sum(onboarding_days)::BIGINT AS gap_days_removed,
       round_even(avg(total_lead_time) * 10, 0) / 10 AS mean_lead_time,
       count(DISTINCT department) AS departments
FROM schedule GROUP BY company_id
