-- uses: _snapshot_emails
SELECT * EXCLUDE (row_id, list_name, action_key, actioned_at, action_type)
FROM _snapshot_emails
WHERE list_name = 'SLA_Email_Tracker'
QUALIFY row_id = max(row_id) OVER (PARTITION BY email_key)
