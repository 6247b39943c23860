-- Daily hires per department with the running total.
WITH d AS (
  SELECT department_id, CAST(hire_datetime AS DATE) AS hire_date, COUNT(id) AS n
  FROM hired_employees WHERE hire_datetime IS NOT NULL AND department_id IS NOT NULL GROUP BY 1, 2
)
SELECT department_id, hire_date, CAST(n AS BIGINT) AS n_hires,
       CAST(SUM(n) OVER (PARTITION BY department_id ORDER BY hire_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM d
