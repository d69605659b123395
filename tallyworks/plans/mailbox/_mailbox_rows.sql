-- Both stored lists as one, with each row's supplier and the owner that summaries credit.
WITH merged AS (
    SELECT *, 'open' AS kind, email_key AS row_key FROM open_emails
    UNION ALL BY NAME
    SELECT *, 'action' AS kind, action_key AS row_key FROM email_actions
), cleaned AS (
    SELECT *, list_transform([lower(sender_email), sender_name, subject], lambda t: regexp_replace(
        regexp_replace(t, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '(?i)^(nan|nat|none)$', '')) AS sender
    FROM merged
)
SELECT *, if(owner_name = '', 'Unassigned', owner_name) AS credited,
       coalesce(
           nullif(trim(regexp_extract(sender[1], '@([^@]*)$', 1), ' .'), ''),
           'name-subject:' || left(nullif(trim(
               regexp_replace(lower(sender[2] || ' ' || sender[3]), '[^a-z0-9]+', '-', 'g'), '-'), ''), 60),
           'unknown:' || left(sha256(array_to_string(sender, '|')), 16)) AS supplier_key,
       greatest(DATE '2025-08-01' - received_at::DATE, 0)::INT AS age_days,
       (greatest(epoch_us(actioned_at) - epoch_us(received_at), 0) + 432000000) // 864000000 AS hundredth_days
FROM cleaned
