-- Per stage table and column: rows, NULLs, distinct non-NULL values, text lengths.
SELECT 'departments' AS table_name, 'id' AS column_name, count(*) AS n_rows, count(*) - count(id) AS n_null,
       count(DISTINCT id) AS n_distinct, NULL AS min_length, NULL AS max_length
FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'department_name' AS column_name, count(*) AS n_rows, count(*) - count(department_name) AS n_null,
       count(DISTINCT department_name) AS n_distinct, min(length(department_name)) AS min_length, max(length(department_name)) AS max_length
FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'load_file_name' AS column_name, count(*) AS n_rows, count(*) - count(load_file_name) AS n_null,
       count(DISTINCT load_file_name) AS n_distinct, min(length(load_file_name)) AS min_length, max(length(load_file_name)) AS max_length
FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'load_timestamp' AS column_name, count(*) AS n_rows, count(*) - count(load_timestamp) AS n_null,
       count(DISTINCT load_timestamp) AS n_distinct, NULL AS min_length, NULL AS max_length
FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'load_row_number' AS column_name, count(*) AS n_rows, count(*) - count(load_row_number) AS n_null,
       count(DISTINCT load_row_number) AS n_distinct, NULL AS min_length, NULL AS max_length
FROM departments
UNION ALL
SELECT 'jobs' AS table_name, 'id' AS column_name, count(*) AS n_rows, count(*) - count(id) AS n_null,
       count(DISTINCT id) AS n_distinct, NULL AS min_length, NULL AS max_length
FROM jobs
UNION ALL
SELECT 'jobs' AS table_name, 'job_name' AS column_name, count(*) AS n_rows, count(*) - count(job_name) AS n_null,
       count(DISTINCT job_name) AS n_distinct, min(length(job_name)) AS min_length, max(length(job_name)) AS max_length
FROM jobs
UNION ALL
SELECT 'jobs' AS table_name, 'load_file_name' AS column_name, count(*) AS n_rows, count(*) - count(load_file_name) AS n_null,
       count(DISTINCT load_file_name) AS n_distinct, min(length(load_file_name)) AS min_length, max(length(load_file_name)) AS max_length
FROM jobs
UNION ALL
SELECT 'jobs' AS table_name, 'load_timestamp' AS column_name, count(*) AS n_rows, count(*) - count(load_timestamp) AS n_null,
       count(DISTINCT load_timestamp) AS n_distinct, NULL AS min_length, NULL AS max_length
FROM jobs
UNION ALL
SELECT 'jobs' AS table_name, 'load_row_number' AS column_name, count(*) AS n_rows, count(*) - count(load_row_number) AS n_null,
       count(DISTINCT load_row_number) AS n_distinct, NULL AS min_length, NULL AS max_length
FROM jobs
UNION ALL
SELECT 'hired_employees' AS table_name, 'id' AS column_name, count(*) AS n_rows, count(*) - count(id) AS n_null,
       count(DISTINCT id) AS n_distinct, NULL AS min_length, NULL AS max_length
FROM hired_employees
UNION ALL
SELECT 'hired_employees' AS table_name, 'employee_name' AS column_name, count(*) AS n_rows, count(*) - count(employee_name) AS n_null,
       count(DISTINCT employee_name) AS n_distinct, min(length(employee_name)) AS min_length, max(length(employee_name)) AS max_length
FROM hired_employees
UNION ALL
SELECT 'hired_employees' AS table_name, 'hire_datetime' AS column_name, count(*) AS n_rows, count(*) - count(hire_datetime) AS n_null,
       count(DISTINCT hire_datetime) AS n_distinct, NULL AS min_length, NULL AS max_length
FROM hired_employees
UNION ALL
SELECT 'hired_employees' AS table_name, 'department_id' AS column_name, count(*) AS n_rows, count(*) - count(department_id) AS n_null,
       count(DISTINCT department_id) AS n_distinct, NULL AS min_length, NULL AS max_length
FROM hired_employees
UNION ALL
SELECT 'hired_employees' AS table_name, 'job_id' AS column_name, count(*) AS n_rows, count(*) - count(job_id) AS n_null,
       count(DISTINCT job_id) AS n_distinct, NULL AS min_length, NULL AS max_length
FROM hired_employees
UNION ALL
SELECT 'hired_employees' AS table_name, 'load_file_name' AS column_name, count(*) AS n_rows, count(*) - count(load_file_name) AS n_null,
       count(DISTINCT load_file_name) AS n_distinct, min(length(load_file_name)) AS min_length, max(length(load_file_name)) AS max_length
FROM hired_employees
UNION ALL
SELECT 'hired_employees' AS table_name, 'load_timestamp' AS column_name, count(*) AS n_rows, count(*) - count(load_timestamp) AS n_null,
       count(DISTINCT load_timestamp) AS n_distinct, NULL AS min_length, NULL AS max_length
FROM hired_employees
UNION ALL
SELECT 'hired_employees' AS table_name, 'load_row_number' AS column_name, count(*) AS n_rows, count(*) - count(load_row_number) AS n_null,
       count(DISTINCT load_row_number) AS n_distinct, NULL AS min_length, NULL AS max_length
FROM hired_employees
