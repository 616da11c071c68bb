-- Risk tier of active staff, or Left, by what was known.
SELECT company_id, employee_id,
       CASE WHEN status = 'Resigned' THEN 'Left' WHEN risk_score >= 0.7 THEN 'High' WHEN risk_score >= 0.4 THEN 'Medium'
            ELSE 'Low' END AS state,
       CASE WHEN status = 'Active' THEN risk_score END AS score
FROM scored
