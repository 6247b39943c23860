-- Hires with their department and job rows attached.
SELECT e.load_row_number AS hire_row, e.id, e.employee_name, e.hire_datetime,
       e.department_id, d.load_row_number AS department_row, d.department_name,
       e.job_id, j.load_row_number AS job_row, j.job_name
FROM hired_employees e
LEFT JOIN departments d ON d.id = e.department_id
LEFT JOIN jobs j ON j.id = e.job_id
