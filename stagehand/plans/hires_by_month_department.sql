-- Monthly hire counts per department id.
SELECT CAST(date_trunc('month', hire_datetime) AS DATE) AS month, department_id, CAST(COUNT(id) AS BIGINT) AS n_hires
FROM hired_employees WHERE hire_datetime IS NOT NULL GROUP BY 1, 2
