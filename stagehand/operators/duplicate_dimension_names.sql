-- Dimension names that coincide after trimming outer white space and lower-casing.
WITH n AS (
  SELECT 'departments' AS table_name, id, department_name AS name FROM departments WHERE department_name IS NOT NULL
  UNION ALL SELECT 'jobs', id, job_name FROM jobs WHERE job_name IS NOT NULL
)
SELECT table_name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS normalized_name,
       list_sort(list(DISTINCT id) FILTER (WHERE id IS NOT NULL)) AS ids,
       list_sort(list(DISTINCT name)) AS names, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM n GROUP BY 1, 2 HAVING COUNT(*) >= 2
