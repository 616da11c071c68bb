-- Chosen backfill option, its cost and the reason for the branch taken.
SELECT company_id, employee_id, daily_rate, selected_strategy, strategy_cost, strategy_gap_days, days_earlier,
       CASE WHEN cash_status = 'TIGHT' THEN 'Cash is tight: cheapest option chosen'
            WHEN priority_score >= 0.8 THEN 'Critical role: overlap so knowledge transfers before the departure'
            WHEN priority_score >= 0.6 THEN
                CASE WHEN daily_rate > 350
                     THEN 'High priority with a costly daily rate: contractor bridge limits spend'
                     ELSE 'High priority at a moderate rate: overlap hiring affordable' END
            ELSE CASE WHEN daily_rate > 300 THEN 'Medium priority with a costly daily rate: standard hiring'
                      ELSE 'Medium priority at a low rate: short contractor bridge' END END AS selection_reason
FROM strategies
