-- uses: _calendar_entries, _credit_entries
WITH entries AS (
    SELECT file_id, bool_and(is_sound) AS all_sound
    FROM (SELECT file_id, is_sound FROM _calendar_entries UNION ALL SELECT file_id, is_sound FROM _credit_entries)
    GROUP BY file_id
)
SELECT file_id, kind,
       CASE WHEN body IS NULL THEN 'bad_json'
            WHEN json_type(body) != 'OBJECT' THEN 'not_object'
            WHEN (body ->> 'app') != 'payables-desk' THEN 'wrong_app'
            WHEN kind = 'credit' AND (body ->> 'feature') != 'production-credit-overrides' THEN 'wrong_feature'
            WHEN json_type(body, '$.added') != 'ARRAY' OR json_type(body, '$.deleted') != 'ARRAY' THEN 'bad_section'
            WHEN all_sound IS NULL THEN 'empty'
            WHEN all_sound THEN 'accepted'
            ELSE 'bad_entry' END AS verdict
FROM _change_bodies LEFT JOIN entries USING (file_id)
WHERE kind IS NOT NULL
