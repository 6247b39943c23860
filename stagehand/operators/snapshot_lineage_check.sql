-- Whether each stage table holds one file numbered 1..n.
WITH s AS (
  SELECT 'departments' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT load_file_name) AS n_files,
         COUNT(DISTINCT load_timestamp) AS n_load_times, MIN(load_row_number) AS min_row, MAX(load_row_number) AS max_row,
         COUNT(load_row_number) AS numbered, COUNT(DISTINCT load_row_number) AS distinct_rows FROM departments
  UNION ALL
  SELECT 'jobs', COUNT(*), COUNT(DISTINCT load_file_name), COUNT(DISTINCT load_timestamp), MIN(load_row_number),
         MAX(load_row_number), COUNT(load_row_number), COUNT(DISTINCT load_row_number) FROM jobs
  UNION ALL
  SELECT 'hired_employees', COUNT(*), COUNT(DISTINCT load_file_name), COUNT(DISTINCT load_timestamp), MIN(load_row_number),
         MAX(load_row_number), COUNT(load_row_number), COUNT(DISTINCT load_row_number) FROM hired_employees
)
SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_files AS BIGINT) AS n_files, CAST(n_load_times AS BIGINT) AS n_load_times,
       min_row, max_row,
       n_rows = 0 OR (n_files = 1 AND n_load_times = 1 AND numbered = n_rows AND distinct_rows = n_rows AND min_row = 1 AND max_row = n_rows) AS consistent
FROM s
