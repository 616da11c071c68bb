-- Positions that must start within a week, soonest first.
SELECT row_number() OVER (ORDER BY days_from_today, priority, company_id, position_id)::INTEGER AS action_rank,
       company_id, position_id, department, priority, days_from_today::INTEGER AS days_from_today, action_status
FROM plan WHERE days_from_today <= 7
