-- The three departments with the highest multipliers per company.
SELECT company_id, rank, department, multiplier, multiplier > 1.1 AS above_threshold
FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY multiplier DESC, department)::INTEGER AS rank
      FROM banded)
WHERE rank <= 3
