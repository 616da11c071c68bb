-- Notice, probability and lead-time statistics per company department.
SELECT company_id, department,
       count(*) FILTER (WHERE hiring_type = 'Replacement') AS replacements,
       round_even(avg(predicted_notice_days) FILTER (WHERE hiring_type = 'Replacement') * 10, 0) / 10
           AS mean_notice,
       min(predicted_notice_days) FILTER (WHERE hiring_type = 'Replacement')::INTEGER AS min_notice,
       max(predicted_notice_days) FILTER (WHERE hiring_type = 'Replacement')::INTEGER AS max_notice,
       round_even(sum(round_even(attrition_probability * 1000, 0)) FILTER (WHERE hiring_type = 'Replacement')
                  / (count(*) FILTER (WHERE hiring_type = 'Replacement') * 100.0::DOUBLE), 0) / 10
           AS mean_probability,
       round_even(avg(lead_time_days), 0) AS mean_lead_time,
       min(lead_time_days)::INTEGER AS min_lead_time, max(lead_time_days)::INTEGER AS max_lead_time
FROM plan GROUP BY company_id, department
