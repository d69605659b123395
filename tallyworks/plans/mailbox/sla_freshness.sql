-- uses: sla_load_summaries
SELECT list_name, count(source_updated_at) AS row_count, max(source_updated_at) AS list_updated_at,
       max(list_updated_at) OVER () AS overall_updated_at
FROM (
    SELECT list_name, source_updated_at FROM sla_load_summaries
    UNION ALL SELECT 'SLA_Email_Tracker', source_updated_at FROM open_emails
    UNION ALL SELECT 'SLA_Action_Log', source_updated_at FROM email_actions
    UNION ALL SELECT list_name, NULL FROM _list_fields
)
GROUP BY list_name
