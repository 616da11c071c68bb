-- Employees whose state at the start of 2026 differs from that a quarter before.
states AS (
    SELECT coalesce(p.company_id, n.company_id) AS company_id, coalesce(p.employee_id, n.employee_id) AS employee_id,
           p.state AS previous_state, n.state AS current_state, p.score AS previous_score, n.score AS current_score
    FROM previous p FULL JOIN present n ON p.company_id = n.company_id AND p.employee_id = n.employee_id
)
SELECT *, CASE WHEN current_state = 'Left' THEN 'left' WHEN current_state IS NULL THEN 'unknown'
               WHEN previous_state IS NULL THEN 'new' WHEN previous_state = 'Left' THEN 'returned'
               WHEN current_state = 'High' OR previous_state = 'Low' THEN 'raised' ELSE 'lowered' END AS change
FROM states WHERE previous_state IS DISTINCT FROM current_state
