-- uses: sla_load_open, sla_load_actions, sla_load_summaries
SELECT list_name, file_name, count(source_updated_at) AS row_count, max(source_updated_at) AS latest_update
FROM import_sla_snapshots LEFT JOIN (
    SELECT list_name, source_updated_at FROM sla_load_summaries
    UNION ALL SELECT 'SLA_Email_Tracker', source_updated_at FROM sla_load_open
    UNION ALL SELECT 'SLA_Action_Log', source_updated_at FROM sla_load_actions
) USING (list_name)
WHERE status = 'current'
GROUP BY list_name, file_name
