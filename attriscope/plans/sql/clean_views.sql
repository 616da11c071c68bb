-- Shared common table expressions (DuckDB) of the cleaned employee table.
base AS (
    SELECT c.company_id, c.employee_id, c.joining_date, c.designation, c.location, c.education, c.project_workload,
           CASE WHEN isnan(c.performance_rating) THEN NULL ELSE c.performance_rating END AS perf,
           CASE WHEN isnan(c.manager_rating) THEN NULL ELSE c.manager_rating END AS mgr,
           CASE lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g'))
                WHEN 'active' THEN 'Active' WHEN 'resigned' THEN 'Resigned' END AS status,
           coalesce(p.department, regexp_replace(c.department, '^\s+|\s+$', '', 'g')) AS department,
           coalesce(try_strptime(regexp_replace(c.resignation_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                    try_strptime(regexp_replace(c.resignation_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y'))::DATE
               AS resignation_date,
           coalesce(try_strptime(regexp_replace(c.last_working_day, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                    try_strptime(regexp_replace(c.last_working_day, '^\s+|\s+$', '', 'g'), '%d/%m/%Y'))::DATE
               AS last_working_day,
           CASE WHEN isnan(c.avg_work_hours) THEN NULL ELSE c.avg_work_hours END AS hours,
           CASE WHEN isnan(c.commute_distance_km) THEN NULL ELSE c.commute_distance_km END AS commute,
           c.days_since_last_promotion::DOUBLE AS promo,
           c.total_experience::DOUBLE AS experience,
           CASE WHEN isnan(c.job_satisfaction_score) THEN NULL ELSE c.job_satisfaction_score END AS sat,
           CASE WHEN isnan(c.market_salary_ratio) THEN NULL ELSE c.market_salary_ratio END AS ratio
    FROM current_emp c
    LEFT JOIN department_policy p
           ON lower(regexp_replace(c.department, '^\s+|\s+$', '', 'g')) = lower(p.department)
    WHERE lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) IN ('active', 'resigned')
),
cuts AS (
    SELECT company_id,
           quantile_cont(hours, 0.05) AS h_lo, quantile_cont(hours, 0.95) AS h_hi,
           quantile_cont(commute, 0.05) AS c_lo, quantile_cont(commute, 0.95) AS c_hi,
           quantile_cont(promo, 0.05) AS p_lo, quantile_cont(promo, 0.95) AS p_hi
    FROM base GROUP BY company_id
),
clipped AS (
    SELECT b.* REPLACE (
               CASE WHEN hours IS NULL THEN NULL ELSE least(greatest(hours, h_lo), h_hi) END AS hours,
               CASE WHEN commute IS NULL THEN NULL ELSE least(greatest(commute, c_lo), c_hi) END AS commute,
               CASE WHEN promo IS NULL THEN NULL ELSE least(greatest(promo, p_lo), p_hi) END AS promo)
    FROM base b JOIN cuts k ON b.company_id = k.company_id
),
medians AS (
    SELECT company_id, median(hours) AS m_hours, median(commute) AS m_commute, median(promo) AS m_promo,
           median(experience) AS m_experience, median(sat) AS m_sat, median(ratio) AS m_ratio
    FROM clipped GROUP BY company_id
),
filled AS (
    SELECT c.company_id, c.employee_id, c.department, c.status, c.joining_date, c.resignation_date,
           c.last_working_day, c.designation, c.location, c.education, c.project_workload, c.perf, c.mgr,
           coalesce(c.hours, m.m_hours) AS avg_work_hours, coalesce(c.commute, m.m_commute) AS commute_distance_km,
           coalesce(c.promo, m.m_promo) AS days_since_last_promotion,
           coalesce(c.experience, m.m_experience) AS total_experience,
           coalesce(c.sat, m.m_sat) AS job_satisfaction_score, coalesce(c.ratio, m.m_ratio) AS market_salary_ratio,
           round_even((DATE '2026-01-01' - c.joining_date) / 365.0::DOUBLE * 10, 0) / 10 AS tenure_years
    FROM clipped c JOIN medians m ON c.company_id = m.company_id
),
cleaned AS (
    SELECT *,
       round_even(total_experience / (tenure_years + 0.1::DOUBLE) * 100, 0) / 100 AS experience_tenure_ratio,
       round_even(market_salary_ratio * job_satisfaction_score * 100, 0) / 100 AS salary_satisfaction,
       CASE WHEN avg_work_hours > 50 THEN 'Poor' WHEN avg_work_hours > 45 THEN 'Average' ELSE 'Good' END
           AS work_life_balance
    FROM filled
)
