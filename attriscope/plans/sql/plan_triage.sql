-- Follow-up label of each hiring-plan position.
SELECT company_id, position_id,
       CASE WHEN days_from_today <= 0 THEN 'Immediate' WHEN days_from_today <= 7 THEN 'Urgent'
            WHEN hiring_type = 'Growth' THEN 'Growth position' ELSE 'Planned' END AS triage
FROM plan
