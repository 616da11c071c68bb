-- Cleaned employees: per-company 5th/95th percentile clipping, medians after
-- clipping, parsed exit dates and derived features (planning date 2026-01-01).
SELECT company_id, employee_id, department, status, joining_date, resignation_date, last_working_day,
       avg_work_hours, commute_distance_km, days_since_last_promotion, total_experience, job_satisfaction_score,
       market_salary_ratio, tenure_years, experience_tenure_ratio, salary_satisfaction, work_life_balance
FROM cleaned
