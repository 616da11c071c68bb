-- Medium-risk Sales employees expected to leave within 120 days.
SELECT company_id, employee_id, department, risk_category, lead_time_days::INTEGER AS lead_time_days
FROM predictions
WHERE department = 'Sales' AND risk_category = 'Medium' AND lead_time_days IS NOT NULL AND lead_time_days <= 120
