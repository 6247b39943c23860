-- Employee ids loaded more than once, with their distinct versions.
SELECT id, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT {'n': employee_name, 't': hire_datetime, 'd': department_id, 'j': job_id}) AS BIGINT) AS n_versions,
       MIN(load_row_number) AS first_row, MAX(load_row_number) AS last_row
FROM hired_employees WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
