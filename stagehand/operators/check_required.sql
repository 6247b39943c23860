-- NULLs in required stage columns, one row per row and column.
SELECT 'departments' AS table_name, load_row_number, c AS column_name FROM (
  SELECT load_row_number, unnest([
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN department_name IS NULL THEN 'department_name' END,
    CASE WHEN load_file_name IS NULL THEN 'load_file_name' END, CASE WHEN load_row_number IS NULL THEN 'load_row_number' END]) AS c
  FROM departments) WHERE c IS NOT NULL
UNION ALL
SELECT 'jobs', load_row_number, c FROM (
  SELECT load_row_number, unnest([
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN job_name IS NULL THEN 'job_name' END,
    CASE WHEN load_file_name IS NULL THEN 'load_file_name' END, CASE WHEN load_row_number IS NULL THEN 'load_row_number' END]) AS c
  FROM jobs) WHERE c IS NOT NULL
UNION ALL
SELECT 'hired_employees', load_row_number, c FROM (
  SELECT load_row_number, unnest([
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN employee_name IS NULL THEN 'employee_name' END,
    CASE WHEN hire_datetime IS NULL THEN 'hire_datetime' END, CASE WHEN department_id IS NULL THEN 'department_id' END,
    CASE WHEN job_id IS NULL THEN 'job_id' END,
    CASE WHEN load_file_name IS NULL THEN 'load_file_name' END, CASE WHEN load_row_number IS NULL THEN 'load_row_number' END]) AS c
  FROM hired_employees) WHERE c IS NOT NULL
