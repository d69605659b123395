-- What the mailbox refresh returns, given the landed snapshot_rows and a valid file for each list.
WITH open_emails AS MATERIALIZED ${sla_load_open}, email_actions AS MATERIALIZED ${sla_load_actions},
headline AS MATERIALIZED ${publish_sla_report}, aged AS (
    SELECT owner_name, sum(open_count) AS emails FROM ${sla_backlog_aging} WHERE is_aged GROUP BY ALL
)
SELECT owner_name, h.week_start, h.week_end, o.open_count,
       coalesce(emails, 0)::BIGINT AS aged_open_count, received, actioned, o.weekly_gap,
       NULL::BIGINT AS weekly_net_change, throughput, o.avg_resolution_days, o.people_needed
FROM ${sla_owner_summary} o LEFT JOIN aged USING (owner_name), headline h
UNION ALL
SELECT NULL, week_start, week_end, open_count, aged_open_count, weekly_received, weekly_actioned,
       weekly_gap, weekly_net_change, avg_actioned_per_owner, avg_resolution_days, people_needed
FROM headline
