-- Companies ranked by financial health, then forecast growth.
SELECT h.company_id, c.company_name, c.industry, h.health_score, h.financial_risk, f.adjusted_growth,
       dense_rank() OVER (ORDER BY h.health_score DESC)::INTEGER AS health_rank,
       row_number() OVER (ORDER BY h.health_score DESC, f.adjusted_growth DESC NULLS LAST, h.company_id)::INTEGER
           AS position
FROM health h LEFT JOIN forecast f ON h.company_id = f.company_id
LEFT JOIN companies c ON h.company_id = c.company_id
