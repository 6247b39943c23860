-- Each department's share of the year's hires.
WITH y AS (
  SELECT CAST(year(hire_datetime) AS INTEGER) AS year, department_id, COUNT(id) AS n
  FROM hired_employees WHERE hire_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT year, department_id, CAST(n AS BIGINT) AS n_hires,
       CASE WHEN SUM(n) OVER (PARTITION BY year) > 0 THEN n / SUM(n) OVER (PARTITION BY year) END AS share
FROM y
