-- Scheduled replacements per company department.
SELECT company_id, department, count(*) AS positions,
       round_even(avg(days_until_action) * 10, 0) / 10 AS mean_days_until_action,
       max(total_lead_time)::INTEGER AS timeline_required, sum(resource_gap_days)::BIGINT AS total_gap_days
FROM schedule GROUP BY company_id, department
