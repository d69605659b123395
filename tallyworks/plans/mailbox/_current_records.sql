-- uses: import_sla_snapshots
-- The records of the current files, with their fields as maps by type.
SELECT row_id, list_name, map(list(field), list(text)) AS texts, map(list(field), list(number)) AS numbers,
       map(list(field), list(moment)) AS times, map(list(field), list(canonical)) AS canonicals
FROM _snapshot_fields
WHERE file_name IN (SELECT file_name FROM import_sla_snapshots WHERE status = 'current')
GROUP BY row_id, list_name
