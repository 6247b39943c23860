-- Violating-row counts per stage table and rule.
WITH r AS (
  SELECT 'departments' AS table_name, 'pk_null' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS n FROM departments
  UNION ALL SELECT 'departments', 'pk_duplicate', COUNT(*) FROM departments WHERE id IN (SELECT id FROM departments GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'departments', 'required_null', COUNT(*) FILTER (WHERE id IS NULL OR department_name IS NULL OR load_file_name IS NULL OR load_row_number IS NULL) FROM departments
  UNION ALL SELECT 'departments', 'max_length', COUNT(*) FILTER (WHERE length(department_name) > 255 OR length(load_file_name) > 255) FROM departments
  UNION ALL SELECT 'departments', 'int32_range', COUNT(*) FILTER (WHERE id NOT BETWEEN -2147483648 AND 2147483647 OR load_row_number NOT BETWEEN -2147483648 AND 2147483647) FROM departments
  UNION ALL SELECT 'jobs', 'pk_null', COUNT(*) FILTER (WHERE id IS NULL) FROM jobs
  UNION ALL SELECT 'jobs', 'pk_duplicate', COUNT(*) FROM jobs WHERE id IN (SELECT id FROM jobs GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'jobs', 'required_null', COUNT(*) FILTER (WHERE id IS NULL OR job_name IS NULL OR load_file_name IS NULL OR load_row_number IS NULL) FROM jobs
  UNION ALL SELECT 'jobs', 'max_length', COUNT(*) FILTER (WHERE length(job_name) > 255 OR length(load_file_name) > 255) FROM jobs
  UNION ALL SELECT 'jobs', 'int32_range', COUNT(*) FILTER (WHERE id NOT BETWEEN -2147483648 AND 2147483647 OR load_row_number NOT BETWEEN -2147483648 AND 2147483647) FROM jobs
  UNION ALL SELECT 'hired_employees', 'pk_null', COUNT(*) FILTER (WHERE id IS NULL) FROM hired_employees
  UNION ALL SELECT 'hired_employees', 'pk_duplicate', COUNT(*) FROM hired_employees WHERE id IN (SELECT id FROM hired_employees GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'hired_employees', 'required_null', COUNT(*) FILTER (WHERE id IS NULL OR employee_name IS NULL OR hire_datetime IS NULL OR department_id IS NULL OR job_id IS NULL OR load_file_name IS NULL OR load_row_number IS NULL) FROM hired_employees
  UNION ALL SELECT 'hired_employees', 'max_length', COUNT(*) FILTER (WHERE length(employee_name) > 255 OR length(load_file_name) > 255) FROM hired_employees
  UNION ALL SELECT 'hired_employees', 'int32_range', COUNT(*) FILTER (WHERE id NOT BETWEEN -2147483648 AND 2147483647 OR department_id NOT BETWEEN -2147483648 AND 2147483647 OR job_id NOT BETWEEN -2147483648 AND 2147483647 OR load_row_number NOT BETWEEN -2147483648 AND 2147483647) FROM hired_employees
  UNION ALL SELECT 'hired_employees', 'orphan_department', COUNT(*) FROM hired_employees WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM departments WHERE id IS NOT NULL)
  UNION ALL SELECT 'hired_employees', 'orphan_job', COUNT(*) FROM hired_employees WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL)
)
SELECT table_name, rule, CAST(n AS BIGINT) AS n_rows FROM r WHERE n > 0
