-- uses: _change_bodies
-- Every entry of every file, raw and as a map v of trimmed text.
WITH sections AS (
    SELECT *, 'add' AS op, json_extract(body, '$.added[*]') AS entries FROM _change_bodies
    UNION ALL
    SELECT *, 'delete', json_extract(body, '$.deleted[*]') FROM _change_bodies
), flattened AS (
    SELECT file_id, file_name, kind, op, unnest(entries) AS entry,
           generate_subscripts(entries, 1)::INT AS entry_no,
           coalesce(nullif(trim(body ->> 'created_by'), ''), 'unknown') AS created_by,
           ['member', 'date', 'type', 'override_id', 'week_start', 'from_member', 'to_member', 'count',
            'work_type', 'country', 'company_code', 'document_type', 'reference', 'reason'] AS fields
    FROM sections
)
SELECT *, map(fields, list_transform(fields, lambda field: coalesce(
    if(try_cast((entry -> field)::VARCHAR AS DOUBLE) = 0, '',
       regexp_replace(entry ->> field, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')), ''))) AS v
FROM flattened
