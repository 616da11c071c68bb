-- First failing check of every delivered record, or none.
SELECT record_id, company_id, employee_id, reason IS NULL AS accepted, reason AS reject_reason
FROM (
    SELECT *,
           CASE WHEN employee_id IS NULL OR regexp_replace(employee_id, '^\s+|\s+$', '', 'g') = '' THEN 'missing_key'
                WHEN status IS NULL OR lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) NOT IN ('active', 'resigned')
                    THEN 'bad_status'
                WHEN department IS NULL OR regexp_replace(department, '^\s+|\s+$', '', 'g') = '' THEN 'bad_department'
                WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'resigned'
                     AND coalesce(try_strptime(regexp_replace(resignation_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                                  try_strptime(regexp_replace(resignation_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y'))
                         IS NULL THEN 'bad_exit_date'
           END AS reason
    FROM employee_records
)
