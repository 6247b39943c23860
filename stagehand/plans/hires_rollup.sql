-- 2021 hires by department and job labels, with department subtotals and a grand total.
WITH l AS (
  SELECT COALESCE(d.department_name, 'N/A') AS department, COALESCE(j.job_name, 'N/A') AS job, e.id
  FROM hired_employees e
  LEFT JOIN departments d ON d.id = e.department_id
  LEFT JOIN jobs j ON j.id = e.job_id
  WHERE e.hire_datetime >= TIMESTAMP '2021-01-01' AND e.hire_datetime < TIMESTAMP '2022-01-01'
)
SELECT department, job, CAST(grouping(department) + grouping(job) AS INTEGER) AS level, CAST(COUNT(id) AS BIGINT) AS n_hires
FROM l GROUP BY ROLLUP (department, job)
