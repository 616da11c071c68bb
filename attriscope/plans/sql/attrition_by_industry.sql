-- Attrition per industry and country across all client companies.
SELECT c.industry, c.country_code, count(DISTINCT s.company_id) AS companies,
       count(*) FILTER (WHERE s.status = 'Active') AS active,
       count(*) FILTER (WHERE s.status = 'Resigned') AS resigned,
       CASE WHEN count(*) FILTER (WHERE s.status = 'Resigned') = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE s.status = 'Resigned'))::DOUBLE / count(*) * 100 END AS attrition_rate
FROM scored s JOIN companies c ON s.company_id = c.company_id
GROUP BY c.industry, c.country_code
