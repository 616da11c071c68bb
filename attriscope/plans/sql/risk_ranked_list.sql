-- High-risk employees across all companies, most likely to leave first.
SELECT row_number() OVER (ORDER BY attrition_probability DESC, company_id, employee_id)::INTEGER AS list_rank,
       company_id, employee_id, name, department, attrition_probability, departure_date,
       predicted_notice_days::INTEGER AS predicted_notice_days
FROM predictions WHERE risk_category = 'High'
