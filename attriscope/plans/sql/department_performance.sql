-- Department performance score and band among active staff.
SELECT company_id, department, headcount, mean_rating, mean_satisfaction, promotion_rate, performance_score,
       CASE WHEN performance_score > 0.8 THEN 'EXCELLENT' WHEN performance_score < 0.6 THEN 'NEEDS HELP'
            ELSE 'GOOD' END AS performance_band
FROM scored_performance
