-- uses: _current_records
WITH emails AS (
    SELECT *, json_object('received_at', canonicals['received_at'], 'sender_email', texts['sender_email'],
                          'subject', texts['subject'])::VARCHAR AS content
    FROM _current_records
    WHERE list_name IN ('SLA_Email_Tracker', 'SLA_Action_Log')
)
SELECT row_id, list_name, coalesce(nullif(texts['email_key'], ''), 'email_' || left(sha256(
    array_to_string(list_transform(regexp_extract_all(content, '\\u.{4}|\\.|.'), lambda c: CASE
        WHEN unicode(c) > 65535 THEN printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
        WHEN unicode(c) > 126 THEN printf('\u%04x', unicode(c))
        WHEN length(c) = 6 THEN lower(c) ELSE c END), '')), 24)) AS email_key,
    coalesce(nullif(texts['action_key'], ''), 'action_' || left(sha256(
        email_key || '|' || canonicals['actioned_at'] || '|' || texts['action_type']), 24)) AS action_key
FROM emails
