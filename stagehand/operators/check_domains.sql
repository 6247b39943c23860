-- Stage values over 255 characters or outside the 32-bit integer range.
WITH v AS (
  SELECT 'departments' AS table_name, load_row_number, unnest([
    CASE WHEN length(department_name) > 255 THEN {'c': 'department_name', 'r': 'max_length'} END,
    CASE WHEN length(load_file_name) > 255 THEN {'c': 'load_file_name', 'r': 'max_length'} END,
    CASE WHEN id NOT BETWEEN -2147483648 AND 2147483647 THEN {'c': 'id', 'r': 'int32_range'} END,
    CASE WHEN load_row_number NOT BETWEEN -2147483648 AND 2147483647 THEN {'c': 'load_row_number', 'r': 'int32_range'} END]) AS x
  FROM departments
  UNION ALL
  SELECT 'jobs', load_row_number, unnest([
    CASE WHEN length(job_name) > 255 THEN {'c': 'job_name', 'r': 'max_length'} END,
    CASE WHEN length(load_file_name) > 255 THEN {'c': 'load_file_name', 'r': 'max_length'} END,
    CASE WHEN id NOT BETWEEN -2147483648 AND 2147483647 THEN {'c': 'id', 'r': 'int32_range'} END,
    CASE WHEN load_row_number NOT BETWEEN -2147483648 AND 2147483647 THEN {'c': 'load_row_number', 'r': 'int32_range'} END])
  FROM jobs
  UNION ALL
  SELECT 'hired_employees', load_row_number, unnest([
    CASE WHEN length(employee_name) > 255 THEN {'c': 'employee_name', 'r': 'max_length'} END,
    CASE WHEN length(load_file_name) > 255 THEN {'c': 'load_file_name', 'r': 'max_length'} END,
    CASE WHEN id NOT BETWEEN -2147483648 AND 2147483647 THEN {'c': 'id', 'r': 'int32_range'} END,
    CASE WHEN department_id NOT BETWEEN -2147483648 AND 2147483647 THEN {'c': 'department_id', 'r': 'int32_range'} END,
    CASE WHEN job_id NOT BETWEEN -2147483648 AND 2147483647 THEN {'c': 'job_id', 'r': 'int32_range'} END,
    CASE WHEN load_row_number NOT BETWEEN -2147483648 AND 2147483647 THEN {'c': 'load_row_number', 'r': 'int32_range'} END])
  FROM hired_employees
)
SELECT table_name, load_row_number, x.c AS column_name, x.r AS rule FROM v WHERE x IS NOT NULL
