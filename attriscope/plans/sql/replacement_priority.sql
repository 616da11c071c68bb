-- How critical each departing employee is to replace.
SELECT company_id, employee_id, performance_used, manager_rating_used, team_size_used, experience_used,
       priority_score, priority_level
FROM rated
