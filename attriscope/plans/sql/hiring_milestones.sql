-- Three dated milestones per scheduled replacement.
SELECT company_id, employee_id, department, 'Start Hiring' AS milestone, optimal_hiring_start AS milestone_date
FROM schedule
UNION ALL
SELECT company_id, employee_id, department, 'Employee Leaves', departure_date FROM schedule
UNION ALL
SELECT company_id, employee_id, department, 'New Hire Ready', new_employee_ready FROM schedule
