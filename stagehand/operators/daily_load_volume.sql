-- Objects, lines and content bytes landed per UTC upload day and routed table.
WITH routed AS (
    SELECT object_id,
           CAST(uploaded_at AS DATE) AS upload_date,
           CASE
               WHEN NOT starts_with(object_key, 'stage/') THEN NULL
               WHEN regexp_full_match(replace(object_key, 'stage/', ''), 'departments_.*\.csv', 's') THEN 'departments'
               WHEN regexp_full_match(replace(object_key, 'stage/', ''), 'hired_employees_.*\.csv', 's') THEN 'hired_employees'
               WHEN regexp_full_match(replace(object_key, 'stage/', ''), 'jobs.*\.csv', 's') THEN 'jobs'
           END AS target_table
    FROM landed_objects
),
stats AS (
    SELECT object_id, count(*) AS n_lines, sum(octet_length(line)) + count(*) - 1 AS n_bytes
    FROM landed_lines
    GROUP BY object_id
)
SELECT upload_date, target_table, count(*) AS n_objects,
       coalesce(sum(n_lines), 0) AS n_lines, coalesce(sum(n_bytes), 0) AS n_bytes
FROM routed LEFT JOIN stats USING (object_id)
GROUP BY upload_date, target_table
