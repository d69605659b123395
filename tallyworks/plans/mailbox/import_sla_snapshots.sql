-- uses: _snapshot_fields
WITH files AS (
    SELECT file_name, list_name, count(cells) AS rows_read,
           count(*) FILTER (row_id IN (SELECT row_id FROM _snapshot_fields WHERE is_bad)) AS bad_rows
    FROM snapshot_rows JOIN _snapshot_routes USING (file_name)
    GROUP BY file_name, list_name
)
SELECT file_name, list_name,
       CASE WHEN list_name IS NULL THEN 'skipped' WHEN bad_rows > 0 THEN 'rejected'
            WHEN rank() OVER (PARTITION BY list_name, bad_rows ORDER BY file_name DESC) = 1 THEN 'current'
            ELSE 'superseded' END AS status,
       rows_read, bad_rows
FROM files
