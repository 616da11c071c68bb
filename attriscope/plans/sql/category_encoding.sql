-- Alphabetical 0-based codes of the six categorical model features.
long AS (
    SELECT 'department' AS column_name, department AS value FROM cleaned
    UNION ALL SELECT 'designation', designation FROM cleaned
    UNION ALL SELECT 'location', location FROM cleaned
    UNION ALL SELECT 'education', education FROM cleaned
    UNION ALL SELECT 'project_workload', project_workload FROM cleaned
    UNION ALL SELECT 'work_life_balance', work_life_balance FROM cleaned
)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code,
       count(*) AS employees
FROM long WHERE value IS NOT NULL GROUP BY column_name, value
