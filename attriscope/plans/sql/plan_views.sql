-- Shared common table expressions (DuckDB) of the hiring plan: company revenue
-- growth, department growth rates, replacement and growth positions.
revenue_rows AS (
    SELECT company_id, revenue,
           row_number() OVER (PARTITION BY company_id
                              ORDER BY regexp_replace(month, '^\s+|\s+$', '', 'g') DESC, seq DESC) AS back
    FROM business_monthly WHERE revenue IS NOT NULL AND NOT isnan(revenue)
),
company_growth AS (
    SELECT company_id,
           CASE WHEN arg_max(revenue, back) > 0 THEN arg_min(revenue, back) / arg_max(revenue, back) - 1 END
               AS revenue_growth
    FROM revenue_rows WHERE back <= 12 GROUP BY company_id
),
rates AS (
    SELECT h.company_id, h.department, h.active_headcount, g.revenue_growth,
           coalesce(p.growth_factor, 0.5) AS growth_factor,
           g.revenue_growth * coalesce(p.growth_factor, 0.5) AS growth_rate,
           coalesce(g.revenue_growth * coalesce(p.growth_factor, 0.5) > 0.10, false) AS high_growth,
           p.department IS NOT NULL AS listed,
           coalesce(p.hiring_days, 45) AS hiring_days
    FROM (SELECT company_id, department, count(*) AS active_headcount FROM scored
          WHERE status = 'Active' AND department IS NOT NULL GROUP BY company_id, department) h
    LEFT JOIN company_growth g ON h.company_id = g.company_id
    LEFT JOIN department_policy p ON h.department = p.department
),
replacement_rows AS (
    SELECT q.company_id, q.employee_id AS position_id, q.department, 'Replacement' AS hiring_type,
           CASE WHEN q.risk_category = 'High' AND coalesce(r.high_growth AND r.listed, false) THEN 'CRITICAL'
                WHEN q.risk_category = 'High' THEN 'HIGH' ELSE 'NORMAL' END AS priority,
           q.attrition_probability, q.departure_date, q.predicted_notice_days, q.risk_category,
           coalesce(pol.hiring_days, 45) AS hiring_days,
           coalesce(pol.onboarding_days, 21) AS onboarding_days
    FROM predictions q
    LEFT JOIN rates r ON q.company_id = r.company_id AND q.department = r.department
    LEFT JOIN department_policy pol ON q.department = pol.department
    WHERE q.risk_category IN ('High', 'Medium')
),
replacements AS (
    SELECT *, departure_date - lead_time_days AS start_hiring_date,
           (departure_date - lead_time_days) - DATE '2026-01-01' AS days_from_today
    FROM (SELECT *, CASE WHEN priority = 'CRITICAL' THEN trunc(0.8::DOUBLE * hiring_days)::INTEGER
                         ELSE hiring_days END AS lead_time_days
          FROM replacement_rows)
),
growth AS (
    SELECT r.company_id, 'GROWTH_' || r.department || '_' || (g.i + 1)::VARCHAR AS position_id, r.department,
           'Growth' AS hiring_type, 'LOW' AS priority, 0.0::DOUBLE AS attrition_probability,
           NULL::DATE AS departure_date, r.hiring_days AS lead_time_days, NULL::INTEGER AS predicted_notice_days,
           DATE '2026-01-01' + (30 * (g.i % 6 + 1))::INTEGER AS start_hiring_date,
           (30 * (g.i % 6 + 1))::INTEGER AS days_from_today
    FROM rates r, generate_series(0, trunc(r.active_headcount * r.growth_rate)::BIGINT - 1) AS g(i)
    WHERE trunc(r.active_headcount * r.growth_rate) > 0
),
plan AS (
    SELECT company_id, position_id, department, hiring_type, priority, attrition_probability, departure_date,
           lead_time_days, start_hiring_date, days_from_today, predicted_notice_days,
           CASE WHEN hiring_type = 'Replacement' AND days_from_today <= 0 THEN 'START IMMEDIATELY'
                ELSE 'Start in ' || days_from_today::VARCHAR || ' days' END AS action_status
    FROM (SELECT company_id, position_id, department, hiring_type, priority, attrition_probability, departure_date,
                 lead_time_days, start_hiring_date, days_from_today, predicted_notice_days FROM replacements
          UNION ALL
          SELECT company_id, position_id, department, hiring_type, priority, attrition_probability, departure_date,
                 lead_time_days, start_hiring_date, days_from_today, predicted_notice_days FROM growth)
),
schedule AS (
    SELECT company_id, position_id AS employee_id, department, departure_date,
           departure_date - (hiring_days + 2 * onboarding_days) AS optimal_hiring_start,
           departure_date - (hiring_days + 2 * onboarding_days) + hiring_days AS new_employee_ready,
           0 AS resource_gap_days, hiring_days::INTEGER AS hiring_timeline_days,
           onboarding_days::INTEGER AS onboarding_days, (hiring_days + onboarding_days)::INTEGER AS total_lead_time,
           d::INTEGER AS days_until_action,
           CASE WHEN d < -30 THEN 'URGENT: ' || abs(d)::VARCHAR || ' days overdue!'
                WHEN d <= 0 THEN 'START NOW!' ELSE 'Start in ' || d::VARCHAR || ' days' END AS action_status
    FROM (SELECT *, (departure_date - (hiring_days + 2 * onboarding_days)) - DATE '2026-01-01' AS d
          FROM replacements)
)
