-- Mean feature values of active employees and of leavers.
long AS (
    SELECT status, name AS feature, value
    FROM (UNPIVOT (SELECT c.status, c.job_satisfaction_score, c.mgr AS manager_rating, c.market_salary_ratio,
                          s.intent AS intent_to_stay_12months, s.engage AS engagement_survey_score,
                          c.perf AS performance_rating, c.avg_work_hours, c.days_since_last_promotion,
                          c.tenure_years
                   FROM cleaned c JOIN scored s ON c.company_id = s.company_id AND c.employee_id = s.employee_id)
          ON COLUMNS(* EXCLUDE (status)) INTO NAME name VALUE value)
)
SELECT f.feature, avg(value) FILTER (WHERE status = 'Active') AS active_mean,
       avg(value) FILTER (WHERE status = 'Resigned') AS resigned_mean,
       avg(value) FILTER (WHERE status = 'Resigned') - avg(value) FILTER (WHERE status = 'Active') AS difference
FROM (VALUES ('job_satisfaction_score'), ('manager_rating'), ('market_salary_ratio'), ('intent_to_stay_12months'),
             ('engagement_survey_score'), ('performance_rating'), ('avg_work_hours'),
             ('days_since_last_promotion'), ('tenure_years')) f(feature)
LEFT JOIN long l ON f.feature = l.feature
GROUP BY f.feature
