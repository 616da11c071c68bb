-- Values beyond 1.5 interquartile ranges per key numeric column of current records.
long AS (
    SELECT name AS column_name, value
    FROM (UNPIVOT (SELECT age::DOUBLE AS age, total_experience::DOUBLE AS total_experience, performance_rating,
                          avg_work_hours, monthly_salary::DOUBLE AS monthly_salary, market_salary_ratio,
                          job_satisfaction_score, manager_rating,
                          days_since_last_promotion::DOUBLE AS days_since_last_promotion, commute_distance_km,
                          intent_to_stay_12months, engagement_survey_score, meeting_participation_score,
                          training_completion_rate FROM current_emp)
          ON COLUMNS(*) INTO NAME name VALUE value)
    WHERE value IS NOT NULL AND NOT isnan(value)
),
quartiles AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long
    GROUP BY column_name
)
SELECT q.column_name, count(*) AS values, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_bound,
       q.q3 + 1.5 * (q.q3 - q.q1) AS upper_bound,
       count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1))
           AS outliers
FROM long l JOIN quartiles q ON l.column_name = q.column_name
GROUP BY q.column_name, q.q1, q.q3
