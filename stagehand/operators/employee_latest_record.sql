-- The last loaded row of every non-NULL employee id.
SELECT id, employee_name, hire_datetime, department_id, job_id, load_file_name, load_timestamp, load_row_number
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_row_number DESC) AS r FROM hired_employees WHERE id IS NOT NULL)
WHERE r = 1
