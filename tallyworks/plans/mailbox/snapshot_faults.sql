-- uses: _snapshot_fields
SELECT row_id, file_name, list_name, min(if(text = '', 'missing ', 'unreadable ') || field) AS fault
FROM _snapshot_fields
WHERE is_bad
GROUP BY ALL
