-- Periods of unchanged department, job title, manager, salary and status of every employee.
WITH keyed AS (
    SELECT * REPLACE (regexp_replace(employee_id, '^\s+|\s+$', '', 'g') AS employee_id) FROM employee_records
),
versions AS (
    SELECT *, list_transform([department, designation, manager_id, monthly_salary::VARCHAR, status],
                             lambda x: coalesce(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '')) AS alike
    FROM keyed WHERE employee_id <> ''
    QUALIFY row_number() OVER (PARTITION BY company_id, employee_id, extract_ts ORDER BY received_at DESC, record_id DESC) = 1
),
marked AS (
    SELECT *, lag(alike) OVER (PARTITION BY company_id, employee_id ORDER BY extract_ts) IS DISTINCT FROM alike AS starts,
           row_number() OVER (PARTITION BY company_id, employee_id ORDER BY extract_ts) AS number,
           count(*) OVER (PARTITION BY company_id, employee_id) AS total
    FROM versions
)
SELECT company_id, employee_id, extract_ts AS valid_from,
       lead(extract_ts) OVER (PARTITION BY company_id, employee_id ORDER BY extract_ts) AS valid_to,
       department, designation, manager_id, monthly_salary, status,
       coalesce(lead(number) OVER (PARTITION BY company_id, employee_id ORDER BY extract_ts), total + 1) - number AS versions
FROM marked WHERE starts
