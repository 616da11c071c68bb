-- Shared common table expressions (DuckDB) of the costed backfill plan.
latest_cash AS (
    SELECT company_id, arg_max(cash_flow, (regexp_replace(month, '^\s+|\s+$', '', 'g'), seq)) AS cash
    FROM financial_monthly WHERE cash_flow IS NOT NULL AND NOT isnan(cash_flow) GROUP BY company_id
),
cash_status AS (
    SELECT c.company_id,
           CASE WHEN l.cash IS NULL THEN 'MODERATE' WHEN l.cash > 1000000 THEN 'HEALTHY'
                WHEN l.cash > 500000 THEN 'MODERATE' ELSE 'TIGHT' END AS cash_status
    FROM companies c LEFT JOIN latest_cash l ON c.company_id = l.company_id
),
priority_inputs AS (
    SELECT r.company_id, r.position_id AS employee_id, r.department, r.attrition_probability AS p,
           r.departure_date, r.hiring_days, r.onboarding_days,
           coalesce(CASE WHEN isnan(e.performance_rating) THEN NULL ELSE e.performance_rating END,
                    least(greatest(5.0::DOUBLE - 2 * r.attrition_probability, 2.0), 5.0)) AS performance_used,
           coalesce(CASE WHEN isnan(e.manager_rating) THEN NULL ELSE e.manager_rating END,
                    least(greatest(8.0::DOUBLE - 3 * r.attrition_probability, 5.0), 10.0)) AS manager_rating_used,
           (CASE WHEN e.team_size IS NULL OR e.team_size <= 0
                 THEN 4 + ('0x' || substr(md5('42|team|' || r.company_id::VARCHAR || '|' || r.position_id), 1, 8))
                      ::UBIGINT % 6
                 ELSE e.team_size END)::INTEGER AS team_size_used,
           coalesce(e.total_experience,
                    2 + ('0x' || substr(md5('42|exp|' || r.company_id::VARCHAR || '|' || r.position_id), 1, 8))
                        ::UBIGINT % 10)::INTEGER AS experience_used,
           e.monthly_salary
    FROM replacements r
    LEFT JOIN current_emp e ON r.company_id = e.company_id AND r.position_id = e.employee_id
),
priorities AS (
    SELECT *, least(1.0::DOUBLE, round_even((0.30::DOUBLE * performance_used / 5
                                              + 0.30::DOUBLE * manager_rating_used / 10
                                              + 0.25::DOUBLE * least(1.0::DOUBLE, 8.0::DOUBLE / team_size_used)
                                              + 0.15::DOUBLE * least(1.0::DOUBLE, experience_used / 10.0::DOUBLE)
                                              + 0.2::DOUBLE * p) * 1000, 0) / 1000) AS priority_score
    FROM priority_inputs
),
rated AS (
    SELECT q.*, s.cash_status,
           round_even(CASE WHEN q.monthly_salary IS NOT NULL AND q.monthly_salary > 0 THEN q.monthly_salary::DOUBLE
                           ELSE coalesce(pol.imputed_monthly_salary, 80000.0) END / 22.0::DOUBLE * 100, 0) / 100
               AS daily_rate,
           CASE WHEN q.priority_score >= 0.8 THEN 'CRITICAL' WHEN q.priority_score >= 0.6 THEN 'HIGH'
                ELSE 'MEDIUM' END AS priority_level
    FROM priorities q
    LEFT JOIN department_policy pol ON q.department = pol.department
    LEFT JOIN cash_status s ON q.company_id = s.company_id
),
options AS (
    SELECT *, daily_rate * onboarding_days AS overlap_cost,
           daily_rate * 1.6::DOUBLE * least(14, onboarding_days) AS bridge_cost,
           daily_rate * onboarding_days * 0.5::DOUBLE AS standard_cost
    FROM rated
),
chosen AS (
    SELECT *,
           CASE WHEN cash_status = 'TIGHT' THEN
                    CASE WHEN overlap_cost <= bridge_cost AND overlap_cost <= standard_cost THEN 'Overlap Hiring'
                         WHEN bridge_cost <= standard_cost THEN 'Contractor Bridge' ELSE 'Standard Hiring' END
                WHEN priority_score >= 0.8 THEN 'Overlap Hiring'
                WHEN priority_score >= 0.6 THEN
                    CASE WHEN daily_rate > 350 THEN 'Contractor Bridge' ELSE 'Overlap Hiring' END
                ELSE CASE WHEN daily_rate > 300 THEN 'Standard Hiring' ELSE 'Contractor Bridge' END END
               AS selected_strategy
    FROM options
),
strategies AS (
    SELECT *,
           round_even(CASE selected_strategy WHEN 'Overlap Hiring' THEN overlap_cost
                           WHEN 'Contractor Bridge' THEN bridge_cost ELSE standard_cost END * 100, 0) / 100
               AS strategy_cost,
           (CASE selected_strategy WHEN 'Overlap Hiring' THEN 0
                 WHEN 'Contractor Bridge' THEN onboarding_days - least(14, onboarding_days)
                 ELSE onboarding_days END)::INTEGER AS strategy_gap_days,
           (CASE selected_strategy WHEN 'Overlap Hiring' THEN onboarding_days
                 WHEN 'Contractor Bridge' THEN 5 ELSE 0 END)::INTEGER AS days_earlier
    FROM chosen
)
