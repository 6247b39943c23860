-- Per listed object: line count, content bytes (lines joined by LF), UTF-8 validity and BOM.
-- A line feed never occurs inside a multi-byte sequence, so the content is valid
-- exactly when every line is.
WITH stats AS (
    SELECT object_id,
           count(*) AS n_lines,
           sum(octet_length(line)) + count(*) - 1 AS n_bytes,
           bool_and(try(decode(line)) IS NOT NULL) AS valid_utf8,
           arg_min(starts_with(hex(line), 'EFBBBF'), line_pos) AS has_bom
    FROM landed_lines
    GROUP BY object_id
)
SELECT o.object_id,
       coalesce(s.n_lines, 0) AS n_lines,
       coalesce(s.n_bytes, 0) AS n_bytes,
       coalesce(s.valid_utf8, true) AS valid_utf8,
       coalesce(s.has_bom, false) AS has_bom
FROM landed_objects o LEFT JOIN stats s USING (object_id)
