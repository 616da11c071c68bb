-- Null shares and distribution distance of each feature before and from 2025-07-01 on.
WITH once AS (
    SELECT * FROM employee_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1
),
wide AS (
    SELECT extract_ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS late, COLUMNS(* EXCLUDE extract_ts)::VARCHAR FROM once
),
long AS (
    SELECT late, feature, x::DOUBLE AS x FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN (
        age, total_experience, performance_rating, avg_work_hours, monthly_salary, market_salary_ratio, salary_change_pct,
        bonus_last_year, job_satisfaction_score, manager_rating, internal_job_applications, days_since_last_promotion,
        leaves_taken_last_year, commute_distance_km, team_size, intent_to_stay_12months, engagement_survey_score,
        meeting_participation_score, time_since_last_promotion_months, training_completion_rate))
),
plain AS (SELECT late, feature, CASE WHEN NOT isnan(x) THEN x END AS x FROM long),
totals AS (
    SELECT feature, count(x) FILTER (WHERE NOT late) AS earlier_values, count(x) FILTER (WHERE late) AS recent_values,
           count(*) FILTER (WHERE NOT late) AS earlier_rows, count(*) FILTER (WHERE late) AS recent_rows
    FROM plain GROUP BY feature
),
curves AS (
    SELECT feature, count(*) FILTER (WHERE NOT late) OVER upto AS earlier, count(*) FILTER (WHERE late) OVER upto AS recent
    FROM plain WHERE x IS NOT NULL WINDOW upto AS (PARTITION BY feature ORDER BY x)
)
SELECT t.feature, earlier_values, recent_values,
       (earlier_rows - earlier_values) / nullif(earlier_rows, 0)::DOUBLE * 100 AS earlier_null_pct,
       (recent_rows - recent_values) / nullif(recent_rows, 0)::DOUBLE * 100 AS recent_null_pct,
       max(abs(earlier / nullif(earlier_values, 0)::DOUBLE - recent / nullif(recent_values, 0)::DOUBLE)) AS distance
FROM totals t LEFT JOIN curves c ON t.feature = c.feature
GROUP BY ALL
