-- Hire rows whose department or job reference matches no dimension id.
SELECT load_row_number, 'department_id' AS column_name, department_id AS value FROM hired_employees
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM departments WHERE id IS NOT NULL)
UNION ALL
SELECT load_row_number, 'job_id', job_id FROM hired_employees
WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL)
