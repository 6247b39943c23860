-- Stage ids that are NULL or repeated, with their row numbers.
SELECT 'departments' AS table_name, id, CAST(COUNT(*) AS BIGINT) AS n_rows, list_sort(list(load_row_number)) AS row_numbers
FROM departments GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'jobs', id, CAST(COUNT(*) AS BIGINT), list_sort(list(load_row_number))
FROM jobs GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'hired_employees', id, CAST(COUNT(*) AS BIGINT), list_sort(list(load_row_number))
FROM hired_employees GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
