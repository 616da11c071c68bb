-- Hiring multiplier per company department.
SELECT company_id, department, factor_a, factor_b, multiplier, band FROM banded
