-- Shared common table expressions (DuckDB): current employee records and the
-- normalised rows every attrition report starts from.
keyed AS (
    SELECT r.*, regexp_replace(r.employee_id, '^\s+|\s+$', '', 'g') AS emp_key
    FROM employee_records r
    WHERE r.employee_id IS NOT NULL AND regexp_replace(r.employee_id, '^\s+|\s+$', '', 'g') <> ''
),
versions AS (
    SELECT company_id, emp_key, count(DISTINCT record_id) AS version_count FROM keyed GROUP BY company_id, emp_key
),
newest AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY company_id, emp_key
                               ORDER BY extract_ts DESC, received_at DESC, record_id DESC) = 1
),
current_emp AS (
    SELECT n.* EXCLUDE (employee_id, emp_key), n.emp_key AS employee_id, v.version_count
    FROM newest n JOIN versions v ON n.company_id = v.company_id AND n.emp_key = v.emp_key
),
prepared AS (
    SELECT c.company_id, c.employee_id, c.designation, c.name, c.lead_time, c.notice_period_type,
           CASE lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g'))
                WHEN 'active' THEN 'Active' WHEN 'resigned' THEN 'Resigned' END AS status,
           coalesce(p.department, regexp_replace(c.department, '^\s+|\s+$', '', 'g')) AS department,
           CASE WHEN isnan(c.job_satisfaction_score) THEN NULL ELSE c.job_satisfaction_score END AS sat,
           CASE WHEN isnan(c.market_salary_ratio) THEN NULL ELSE c.market_salary_ratio END AS ratio,
           CASE WHEN isnan(c.manager_rating) THEN NULL ELSE c.manager_rating END AS mgr,
           CASE WHEN isnan(c.intent_to_stay_12months) THEN NULL ELSE c.intent_to_stay_12months END AS intent,
           CASE WHEN isnan(c.engagement_survey_score) THEN NULL ELSE c.engagement_survey_score END AS engage,
           CASE WHEN isnan(c.meeting_participation_score) THEN NULL ELSE c.meeting_participation_score END AS meet,
           c.days_since_last_promotion AS promo_days, c.time_since_last_promotion_months AS promo_months,
           c.internal_job_applications AS applications,
           CASE WHEN isnan(c.performance_rating) THEN NULL ELSE c.performance_rating END AS perf,
           CASE WHEN isnan(c.avg_work_hours) THEN NULL ELSE c.avg_work_hours END AS hours,
           CASE WHEN isnan(c.commute_distance_km) THEN NULL ELSE c.commute_distance_km END AS commute,
           CASE WHEN isnan(c.training_completion_rate) THEN NULL ELSE c.training_completion_rate END AS training
    FROM current_emp c
    LEFT JOIN department_policy p
           ON lower(regexp_replace(c.department, '^\s+|\s+$', '', 'g')) = lower(p.department)
    WHERE lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) IN ('active', 'resigned')
),
scored AS (
    SELECT *,
        round_even(least(
            coalesce(CASE WHEN sat < 4 THEN 0.25 WHEN sat < 6 THEN 0.15 END, 0)
          + coalesce(CASE WHEN ratio < 0.85 THEN 0.20 WHEN ratio < 0.95 THEN 0.10 END, 0)
          + coalesce(CASE WHEN mgr < 5 THEN 0.18 WHEN mgr < 7 THEN 0.08 END, 0)
          + coalesce(CASE WHEN intent < 4 THEN 0.35 WHEN intent < 6 THEN 0.20 END, 0)
          + coalesce(CASE WHEN engage < 4 THEN 0.30 WHEN engage < 6 THEN 0.15 END, 0)
          + coalesce(CASE WHEN meet < 5 THEN 0.20 WHEN meet < 7 THEN 0.10 END, 0)
          + CASE WHEN promo_days > 900 THEN 0.12 ELSE 0 END
          + CASE WHEN promo_months > 36 THEN 0.15 ELSE 0 END
          + CASE WHEN applications > 1 THEN 0.15 ELSE 0 END
          + CASE WHEN perf < 2.5 THEN 0.10 ELSE 0 END
          + CASE WHEN hours > 55 THEN 0.08 ELSE 0 END
          + CASE WHEN commute > 25 THEN 0.05 ELSE 0 END
          + CASE WHEN training < 0.5 THEN 0.12 ELSE 0 END, 0.9)::DOUBLE * 1000, 0) / 1000 AS risk_score,
        (CASE WHEN sat < 6 THEN 1 ELSE 0 END + CASE WHEN ratio < 0.95 THEN 1 ELSE 0 END
          + CASE WHEN mgr < 7 THEN 1 ELSE 0 END + CASE WHEN intent < 6 THEN 1 ELSE 0 END
          + CASE WHEN engage < 6 THEN 1 ELSE 0 END + CASE WHEN meet < 7 THEN 1 ELSE 0 END
          + CASE WHEN promo_days > 900 THEN 1 ELSE 0 END + CASE WHEN promo_months > 36 THEN 1 ELSE 0 END
          + CASE WHEN applications > 1 THEN 1 ELSE 0 END + CASE WHEN perf < 2.5 THEN 1 ELSE 0 END
          + CASE WHEN hours > 55 THEN 1 ELSE 0 END + CASE WHEN commute > 25 THEN 1 ELSE 0 END
          + CASE WHEN training < 0.5 THEN 1 ELSE 0 END)::INTEGER AS rules_fired,
        CASE WHEN contains(designation, 'Manager') OR contains(designation, 'Director')
                  OR contains(designation, 'VP') OR contains(designation, 'CFO') THEN 'Executive'
             WHEN contains(designation, 'Senior') OR contains(designation, 'Lead') THEN 'Senior'
             WHEN department IN ('Engineering', 'Finance') THEN 'Professional'
             ELSE 'Standard' END AS notice_type
    FROM prepared
),
estimates AS (
    SELECT company_id, employee_id, name, department, sat, risk_score AS attrition_probability,
           CASE WHEN risk_score >= 0.7 THEN 'High' WHEN risk_score >= 0.4 THEN 'Medium' ELSE 'Low' END
               AS risk_category,
           CASE notice_type WHEN 'Executive' THEN 90 WHEN 'Senior' THEN 60 WHEN 'Professional' THEN 30
                ELSE 14 END AS predicted_notice_days,
           DATE '2026-01-01' + CAST(CASE WHEN risk_score >= 0.7 THEN 30 + h % 60
                                         WHEN risk_score >= 0.4 THEN 90 + h % 90
                                         ELSE 180 + h % 185 END AS INTEGER) AS resignation_date
    FROM (SELECT *, ('0x' || substr(md5('42|resign|' || company_id::VARCHAR || '|' || employee_id), 1, 8))::UBIGINT
                     AS h
          FROM scored WHERE status = 'Active')
),
predictions AS (
    SELECT *, resignation_date + predicted_notice_days AS departure_date,
           (resignation_date + predicted_notice_days) - DATE '2026-01-01' AS lead_time_days
    FROM estimates
)
