-- Weighted rule score of each active employee.
SELECT company_id, employee_id, risk_score, rules_fired FROM scored WHERE status = 'Active'
