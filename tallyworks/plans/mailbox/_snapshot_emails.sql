-- uses: assign_stable_keys
SELECT row_id, list_name, action_key, email_key, times['received_at'] AS received_at,
       times['actioned_at'] AS actioned_at, texts['sender_email'] AS sender_email,
       texts['sender_name'] AS sender_name, texts['subject'] AS subject, texts['owner_name'] AS owner_name,
       texts['action_type'] AS action_type, texts['folder_path'] AS folder_path, texts['sla_status'] AS sla_status,
       coalesce(
           nullif(trim(regexp_extract(lower(sender_email), '@([^@]*)$', 1), ' .'), ''),
           'name-subject:' || left(nullif(trim(
               regexp_replace(lower(sender_name || ' ' || subject), '[^a-z0-9]+', '-', 'g'), '-'), ''), 60),
           'unknown:' || left(sha256(concat_ws('|', lower(sender_email), sender_name, subject)), 16)) AS supplier_key,
       times['source_updated_at'] AS source_updated_at
FROM _current_records JOIN assign_stable_keys USING (row_id, list_name)
