-- Growth plan cost against the hiring budget per company.
SELECT b.company_id, h.health_score, h.financial_risk, f.adjusted_growth, b.budget, b.budget_status,
       coalesce(c.cost, 0.0) AS total_monthly_cost,
       CASE WHEN coalesce(c.cost, 0.0) <= b.budget THEN 'FEASIBLE' ELSE 'OVER BUDGET' END AS feasibility,
       CASE WHEN b.budget = 0 THEN 0.0 ELSE coalesce(c.cost, 0.0) / b.budget * 100 END AS utilisation_pct
FROM budget b
LEFT JOIN (SELECT company_id, sum(monthly_cost ORDER BY monthly_cost) AS cost FROM growth_plan GROUP BY company_id) c
       ON b.company_id = c.company_id
LEFT JOIN health h ON b.company_id = h.company_id
LEFT JOIN forecast f ON b.company_id = f.company_id
