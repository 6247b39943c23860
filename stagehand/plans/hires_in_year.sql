-- Hire rows of 2021 with their year and quarter.
SELECT *, CAST(year(hire_datetime) AS INTEGER) AS hire_year, CAST(quarter(hire_datetime) AS INTEGER) AS hire_quarter
FROM hired_employees
WHERE hire_datetime >= TIMESTAMP '2021-01-01' AND hire_datetime < TIMESTAMP '2022-01-01'
