-- Nulls (and NaN in double columns) per column of the raw employee extract.
counts AS (
    SELECT 'record_id' AS column_name, count(*) FILTER (WHERE record_id IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'company_id' AS column_name, count(*) FILTER (WHERE company_id IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'employee_id' AS column_name, count(*) FILTER (WHERE employee_id IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'extract_ts' AS column_name, count(*) FILTER (WHERE extract_ts IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'received_at' AS column_name, count(*) FILTER (WHERE received_at IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'location' AS column_name, count(*) FILTER (WHERE location IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'education' AS column_name, count(*) FILTER (WHERE education IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'total_experience' AS column_name, count(*) FILTER (WHERE total_experience IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'department' AS column_name, count(*) FILTER (WHERE department IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'designation' AS column_name, count(*) FILTER (WHERE designation IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'manager_id' AS column_name, count(*) FILTER (WHERE manager_id IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'joining_date' AS column_name, count(*) FILTER (WHERE joining_date IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'performance_rating' AS column_name, count(*) FILTER (WHERE performance_rating IS NULL OR isnan(performance_rating)) AS null_count FROM employee_records
    UNION ALL
    SELECT 'avg_work_hours' AS column_name, count(*) FILTER (WHERE avg_work_hours IS NULL OR isnan(avg_work_hours)) AS null_count FROM employee_records
    UNION ALL
    SELECT 'project_workload' AS column_name, count(*) FILTER (WHERE project_workload IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'remote_work_days_monthly' AS column_name, count(*) FILTER (WHERE remote_work_days_monthly IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'monthly_salary' AS column_name, count(*) FILTER (WHERE monthly_salary IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'market_salary_ratio' AS column_name, count(*) FILTER (WHERE market_salary_ratio IS NULL OR isnan(market_salary_ratio)) AS null_count FROM employee_records
    UNION ALL
    SELECT 'salary_change_pct' AS column_name, count(*) FILTER (WHERE salary_change_pct IS NULL OR isnan(salary_change_pct)) AS null_count FROM employee_records
    UNION ALL
    SELECT 'bonus_last_year' AS column_name, count(*) FILTER (WHERE bonus_last_year IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'job_satisfaction_score' AS column_name, count(*) FILTER (WHERE job_satisfaction_score IS NULL OR isnan(job_satisfaction_score)) AS null_count FROM employee_records
    UNION ALL
    SELECT 'manager_rating' AS column_name, count(*) FILTER (WHERE manager_rating IS NULL OR isnan(manager_rating)) AS null_count FROM employee_records
    UNION ALL
    SELECT 'internal_job_applications' AS column_name, count(*) FILTER (WHERE internal_job_applications IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'days_since_last_promotion' AS column_name, count(*) FILTER (WHERE days_since_last_promotion IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'leaves_taken_last_year' AS column_name, count(*) FILTER (WHERE leaves_taken_last_year IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'team_size' AS column_name, count(*) FILTER (WHERE team_size IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'commute_distance_km' AS column_name, count(*) FILTER (WHERE commute_distance_km IS NULL OR isnan(commute_distance_km)) AS null_count FROM employee_records
    UNION ALL
    SELECT 'intent_to_stay_12months' AS column_name, count(*) FILTER (WHERE intent_to_stay_12months IS NULL OR isnan(intent_to_stay_12months)) AS null_count FROM employee_records
    UNION ALL
    SELECT 'engagement_survey_score' AS column_name, count(*) FILTER (WHERE engagement_survey_score IS NULL OR isnan(engagement_survey_score)) AS null_count FROM employee_records
    UNION ALL
    SELECT 'meeting_participation_score' AS column_name, count(*) FILTER (WHERE meeting_participation_score IS NULL OR isnan(meeting_participation_score)) AS null_count FROM employee_records
    UNION ALL
    SELECT 'time_since_last_promotion_months' AS column_name, count(*) FILTER (WHERE time_since_last_promotion_months IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'training_completion_rate' AS column_name, count(*) FILTER (WHERE training_completion_rate IS NULL OR isnan(training_completion_rate)) AS null_count FROM employee_records
    UNION ALL
    SELECT 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'resignation_date' AS column_name, count(*) FILTER (WHERE resignation_date IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'last_working_day' AS column_name, count(*) FILTER (WHERE last_working_day IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'lead_time' AS column_name, count(*) FILTER (WHERE lead_time IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'notice_period_type' AS column_name, count(*) FILTER (WHERE notice_period_type IS NULL) AS null_count FROM employee_records
    UNION ALL
    SELECT 'hr_comment' AS column_name, count(*) FILTER (WHERE hr_comment IS NULL) AS null_count FROM employee_records
),
total AS (SELECT count(*) AS row_count FROM employee_records)
SELECT column_name, row_count, null_count, null_count::DOUBLE / row_count * 100 AS null_pct,
       null_count > 0 AS has_nulls
FROM counts, total
