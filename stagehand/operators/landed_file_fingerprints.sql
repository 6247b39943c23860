-- SHA-256 of each listed object's content (lines in order, joined by LF) and the
-- smallest earlier object with the same digest.
WITH digests AS (
    SELECT object_id,
           sha256(list_reduce(list(line ORDER BY line_pos), lambda x, y: x || '\x0A'::BLOB || y)) AS content_sha256
    FROM landed_lines
    GROUP BY object_id
),
per_object AS (
    SELECT o.object_id, coalesce(d.content_sha256, sha256(''::BLOB)) AS content_sha256
    FROM landed_objects o LEFT JOIN digests d USING (object_id)
)
SELECT object_id, content_sha256,
       CASE WHEN min(object_id) OVER (PARTITION BY content_sha256) < object_id
            THEN min(object_id) OVER (PARTITION BY content_sha256) END AS duplicate_of
FROM per_object
