-- Listed objects that no feed pattern routes, keys compared as listed.
SELECT object_id, bucket, object_key,
       CASE WHEN starts_with(object_key, 'stage/') THEN 'no_feed' ELSE 'outside_prefix' END AS reason
FROM landed_objects
WHERE NOT starts_with(object_key, 'stage/')
   OR NOT (
       regexp_full_match(replace(object_key, 'stage/', ''), 'departments_.*\.csv', 's')
       OR regexp_full_match(replace(object_key, 'stage/', ''), 'hired_employees_.*\.csv', 's')
       OR regexp_full_match(replace(object_key, 'stage/', ''), 'jobs.*\.csv', 's')
   )
