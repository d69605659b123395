-- uses: quarantine_change_files
WITH identified AS (
    SELECT *, json_object('company_code', company_code, 'count', credit_count, 'country', country,
        'date', credit_date, 'document_type', document_type, 'from_member', from_member,
        'reference', reference, 'to_member', to_member, 'work_type', work_type)::VARCHAR AS content
    FROM _credit_entries
    WHERE file_id IN (SELECT file_id FROM quarantine_change_files WHERE verdict = 'accepted')
)
SELECT * EXCLUDE (is_sound, content) REPLACE (coalesce(nullif(override_id, ''), 'prod_' || left(sha256(
    array_to_string(list_transform(regexp_extract_all(content, '\\u.{4}|\\.|.'), lambda c: CASE
        WHEN unicode(c) > 65535 THEN printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
        WHEN unicode(c) > 126 THEN printf('\u%04x', unicode(c))
        WHEN length(c) = 6 THEN lower(c) ELSE c END), '')), 24)) AS override_id)
FROM identified
