-- uses: sla_load_summaries, _mailbox_rows
WITH choices AS (
    SELECT 1 AS preference, week_start, week_end FROM sla_load_summaries WHERE week_start IS NOT NULL
    UNION ALL
    SELECT 2, date_trunc('week', coalesce(max(greatest(received_at, actioned_at)), DATE '2025-08-01'))::DATE AS monday,
           monday + 4
    FROM _mailbox_rows
), week AS (
    SELECT week_start, week_end FROM choices ORDER BY preference, week_start DESC, week_end DESC LIMIT 1
), flow AS (
    SELECT *,
        (SELECT count(DISTINCT email_key) FROM _mailbox_rows
         WHERE received_at::DATE BETWEEN week_start AND week_end) AS weekly_received,
        (SELECT count(DISTINCT email_key) FROM _mailbox_rows
         WHERE actioned_at::DATE BETWEEN week_start AND week_end) AS weekly_actioned
    FROM week
)
SELECT *, weekly_received - weekly_actioned AS weekly_gap,
       coalesce((SELECT sum(net_change) FROM sla_load_summaries s WHERE s.week_start = flow.week_start),
                weekly_gap)::BIGINT AS weekly_net_change
FROM flow
