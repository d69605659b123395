-- uses: _list_fields
SELECT file_name, (
    SELECT arg_min(list_name, list_no) FROM _list_fields
    WHERE contains(regexp_replace(regexp_extract(lower(file_name), '^(.*)\.(json|csv|xlsx)$', 1), '[^a-z0-9]', '', 'g'),
                   replace(lower(list_name), '_', ''))) AS list_name
FROM (SELECT DISTINCT file_name FROM snapshot_rows)
