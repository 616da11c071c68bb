-- Stand-in predictions: rule score as probability, notice policy as notice length.
SELECT company_id, employee_id, attrition_probability, risk_category, predicted_notice_days::INTEGER
       AS predicted_notice_days, resignation_date, departure_date, lead_time_days::INTEGER AS lead_time_days
FROM predictions
