-- Yearly hire counts per department id with the previous year's count.
WITH y AS (
  SELECT department_id, CAST(year(hire_datetime) AS INTEGER) AS year, COUNT(id) AS n
  FROM hired_employees WHERE hire_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT a.department_id, a.year, CAST(a.n AS BIGINT) AS n_hires, CAST(COALESCE(b.n, 0) AS BIGINT) AS prev_count,
       CAST(a.n - COALESCE(b.n, 0) AS BIGINT) AS change
FROM y a LEFT JOIN y b ON a.department_id IS NOT DISTINCT FROM b.department_id AND b.year = a.year - 1
