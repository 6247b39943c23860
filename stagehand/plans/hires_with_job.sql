-- Every hire row with each jobs row its job_id matches, or once with none.
SELECT e.load_row_number AS hire_row, e.id AS hire_id, e.job_id, j.load_row_number AS job_row, j.job_name
FROM hired_employees e LEFT JOIN jobs j ON j.id = e.job_id
