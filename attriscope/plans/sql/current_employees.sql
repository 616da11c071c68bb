-- One latest record per (company, trimmed employee id) with its version count.
SELECT company_id, employee_id, record_id, extract_ts, received_at, version_count FROM current_emp
