-- Replacements whose hiring is due within 7 days by the schedule or within 14 by the backfill plan.
due AS (
    SELECT 'schedule' AS plan, company_id, employee_id, departure_date, optimal_hiring_start AS hiring_start,
           days_until_action, action_status FROM schedule WHERE days_until_action <= 7
    UNION ALL
    SELECT 'strategy', company_id, employee_id, departure_date, optimized_hiring_start, days_until_action, action_status
    FROM backfill WHERE days_until_action <= 14
)
SELECT plan, d.company_id, d.employee_id, p.name, p.department, departure_date, hiring_start, days_until_action, action_status,
       row_number() OVER (PARTITION BY plan, d.company_id ORDER BY days_until_action, d.employee_id)::INTEGER AS action_rank
FROM due d JOIN prepared p ON d.company_id = p.company_id AND d.employee_id = p.employee_id
