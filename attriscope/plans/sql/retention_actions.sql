-- Numbered retention actions of each High or Medium risk employee.
actions AS (
    SELECT q.company_id, q.employee_id, list_filter([
               CASE WHEN s.sat < 5 THEN {'code': 'retention_meeting', 'severity': 'critical'}
                    WHEN s.sat < 7 THEN {'code': 'one_on_one', 'severity': 'info'} END,
               CASE WHEN s.ratio < 0.8 THEN {'code': 'pay_escalation', 'severity': 'critical'}
                    WHEN s.ratio < 0.9 THEN {'code': 'pay_review', 'severity': 'info'} END,
               CASE WHEN s.mgr < 5 THEN {'code': 'manager_change', 'severity': 'critical'}
                    WHEN s.mgr < 7 THEN {'code': 'relationship_review', 'severity': 'info'} END,
               CASE WHEN s.intent < 4 THEN {'code': 'emergency_action', 'severity': 'critical'} END,
               CASE WHEN s.engage < 4 THEN {'code': 'engagement_initiative', 'severity': 'info'} END,
               CASE WHEN q.lead_time_days <= 60 THEN {'code': 'immediate_meeting', 'severity': 'critical'}
                    WHEN q.lead_time_days <= 120 THEN {'code': 'retention_plan', 'severity': 'warning'} END,
               CASE WHEN q.predicted_notice_days < 30 THEN {'code': 'expedite_backfill', 'severity': 'info'}
                    WHEN q.predicted_notice_days > 60 THEN {'code': 'thorough_handover', 'severity': 'info'} END
           ], lambda x: x IS NOT NULL) AS fired
    FROM predictions q JOIN scored s ON q.company_id = s.company_id AND q.employee_id = s.employee_id
    WHERE q.risk_category IN ('High', 'Medium')
),
listed AS (
    SELECT company_id, employee_id,
           CASE WHEN len(fired) > 0 THEN fired ELSE [{'code': 'monitor', 'severity': 'info'}] END AS fired
    FROM actions
)
SELECT company_id, employee_id, i::INTEGER AS action_no, fired[i].code AS action_code,
       fired[i].severity AS severity
FROM listed, range(1, len(fired) + 1) AS r(i)
