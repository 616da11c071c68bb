-- Growth hires and monthly cost per company department.
SELECT * FROM growth_plan
