-- Active people under each active manager, over any number of steps, and how many are likely to leave.
people AS (
    SELECT p.company_id, p.employee_id, p.status, e.risk_category, e.attrition_probability,
           regexp_replace(c.manager_id, '^\s+|\s+$', '', 'g') AS boss
    FROM prepared p JOIN current_emp c ON p.company_id = c.company_id AND p.employee_id = c.employee_id
    LEFT JOIN estimates e ON p.company_id = e.company_id AND p.employee_id = e.employee_id
),
lines AS (
    SELECT p.company_id, p.employee_id, m.employee_id AS manager, m.boss, [p.employee_id, m.employee_id] AS path
    FROM people p JOIN people m ON p.company_id = m.company_id AND p.boss = m.employee_id AND p.employee_id <> m.employee_id
    UNION ALL
    SELECT l.company_id, l.employee_id, m.employee_id, m.boss, list_append(path, m.employee_id)
    FROM lines l JOIN people m ON l.company_id = m.company_id AND l.boss = m.employee_id AND NOT list_contains(path, m.employee_id)
)
SELECT l.company_id, l.manager AS employee_id, count(*) FILTER (WHERE len(path) = 2) AS direct_reports,
       count(*) AS all_reports, count(*) FILTER (WHERE p.risk_category = 'High') AS high_risk,
       count(*) FILTER (WHERE p.risk_category = 'Medium') AS medium_risk, avg(p.attrition_probability) AS mean_probability,
       (max(len(path)) - 1)::INT AS levels
FROM lines l
JOIN people p ON l.company_id = p.company_id AND l.employee_id = p.employee_id AND p.status = 'Active'
JOIN people m ON l.company_id = m.company_id AND l.manager = m.employee_id AND m.status = 'Active'
GROUP BY l.company_id, l.manager
