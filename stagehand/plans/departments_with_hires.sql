-- Every department row with each of its 2021 hires, or once with none.
SELECT d.load_row_number AS department_row, d.id AS department_id, d.department_name,
       e.load_row_number AS hire_row, e.id AS hire_id, e.job_id, e.hire_datetime
FROM departments d
LEFT JOIN hired_employees e
  ON e.department_id = d.id
  AND e.hire_datetime >= TIMESTAMP '2021-01-01' AND e.hire_datetime < TIMESTAMP '2022-01-01'
