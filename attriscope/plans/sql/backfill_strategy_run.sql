-- The costed backfill plan with dated hiring start, ready date and remaining gap.
SELECT company_id, employee_id, priority_level, selected_strategy, strategy_cost, departure_date,
       departure_date - (hiring_days + days_earlier) AS optimized_hiring_start,
       departure_date - (hiring_days + days_earlier) + hiring_days AS new_employee_ready,
       greatest(0, departure_date - (departure_date - (hiring_days + days_earlier) + hiring_days))::INTEGER
           AS resource_gap_days,
       (strategy_gap_days - greatest(0, departure_date - (departure_date - (hiring_days + days_earlier)
                                                          + hiring_days)))::INTEGER AS gap_eliminated,
       ((departure_date - (hiring_days + days_earlier)) - DATE '2026-01-01')::INTEGER AS days_until_action,
       CASE WHEN (departure_date - (hiring_days + days_earlier)) - DATE '2026-01-01' <= 0 THEN 'START NOW'
            ELSE 'Start in ' || ((departure_date - (hiring_days + days_earlier)) - DATE '2026-01-01')::VARCHAR
                 || ' days' END AS action_status
FROM strategies
