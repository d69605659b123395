-- uses: _snapshot_emails
SELECT * EXCLUDE (row_id, list_name, sla_status)
FROM _snapshot_emails
WHERE list_name = 'SLA_Action_Log'
QUALIFY row_id = max(row_id) OVER (PARTITION BY action_key)
