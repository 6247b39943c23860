-- Departments ranked by hires within each year.
WITH y AS (
  SELECT CAST(year(hire_datetime) AS INTEGER) AS year, department_id, COUNT(id) AS n
  FROM hired_employees WHERE hire_datetime IS NOT NULL AND department_id IS NOT NULL GROUP BY 1, 2
)
SELECT year, department_id, CAST(n AS BIGINT) AS n_hires, CAST(rank() OVER (PARTITION BY year ORDER BY n DESC) AS INTEGER) AS hire_rank
FROM y
