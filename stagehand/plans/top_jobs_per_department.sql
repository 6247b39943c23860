-- The five most hired jobs of each department.
WITH p AS (
  SELECT department_id, job_id, COUNT(id) AS n FROM hired_employees
  WHERE department_id IS NOT NULL AND job_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY n DESC, job_id) AS position FROM p
)
SELECT department_id, CAST(position AS INTEGER) AS position, job_id, CAST(n AS BIGINT) AS n_hires FROM r WHERE position <= 5
