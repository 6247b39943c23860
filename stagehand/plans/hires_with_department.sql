-- Every hire row with each departments row its department_id matches, or once with none.
SELECT e.load_row_number AS hire_row, e.id AS hire_id, e.department_id,
       d.load_row_number AS department_row, d.department_name
FROM hired_employees e LEFT JOIN departments d ON d.id = e.department_id
