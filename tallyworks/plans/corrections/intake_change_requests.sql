-- uses: _change_entries
WITH typed AS (
    SELECT *, list_filter(fields, lambda f: json_type(entry, f) = 'VARCHAR' AND v[f] != '') AS filled,
           regexp_full_match(entry ->> 'date', '\d{4}-\d\d-\d\d') AS is_dated
    FROM _change_entries
), unsound AS (
    SELECT file_id FROM typed
    WHERE CASE
        WHEN kind = 'calendar' THEN is_dated AND list_contains(filled, 'member')
            AND (op = 'delete' OR (entry ->> 'type') IN ('Holiday', 'Sickness', 'Other', 'Half Day'))
        WHEN op = 'delete' THEN list_contains(filled, 'override_id')
        ELSE is_dated AND list_has_all(filled, ['from_member', 'to_member'])
            AND (entry ->> 'from_member') != (entry ->> 'to_member')
            AND regexp_full_match((entry -> 'count')::VARCHAR, '[1-9]\d*')
            AND (entry ->> 'work_type') IN ('manual', 'csv', 'envoy')
            AND list_filter(['country', 'company_code', 'document_type', 'reference', 'reason'],
                            lambda f: json_type(entry, f) NOT IN ('VARCHAR', 'NULL')) = []
    END IS NOT true
)
SELECT file_id, CASE
    WHEN NOT regexp_full_match(file_name,
        'invoice_(calendar|production_overrides)_pending_\d{4}(-\d\d){5}_[A-Za-z0-9._-]+\.json') THEN 'name'
    WHEN (json_type(body) = 'OBJECT' AND strlen(body_text) <= 1000000) IS NOT true THEN 'body'
    WHEN (try_cast((body -> 'version')::VARCHAR AS DOUBLE) = 1 AND (body ->> 'app') = 'payables-desk'
        AND json_type(body, 'created_at') = 'VARCHAR' AND trim(body ->> 'created_at') != ''
        AND json_type(body, 'created_by') = 'VARCHAR' AND trim(body ->> 'created_by') != ''
        AND (kind = 'calendar' OR (body ->> 'feature') = 'production-credit-overrides')) IS NOT true THEN 'header'
    WHEN (json_type(body, 'added') = 'ARRAY' AND json_type(body, 'deleted') = 'ARRAY') IS NOT true THEN 'sections'
    WHEN file_id IN (SELECT file_id FROM unsound) THEN 'entry'
    ELSE 'accepted' END AS verdict
FROM _change_bodies
