-- uses: sla_weekly_flow
WITH active AS (
    SELECT r.*, kind = 'action' AND row_number() OVER (
        PARTITION BY kind, email_key ORDER BY actioned_at DESC, action_key) = 1 AS decides
    FROM _mailbox_rows r, sla_weekly_flow
    WHERE kind = 'open' OR actioned_at::DATE BETWEEN week_start AND week_end
), figures AS (
    SELECT count(*) FILTER (kind = 'open') AS open_count,
           count(*) FILTER (kind = 'open' AND age_days >= 5) AS aged_open_count,
           greatest(count(DISTINCT credited), 1) AS owners, greatest(count(*) FILTER (decides), 1) AS resolved,
           coalesce(sum(hundredth_days) FILTER (decides), 0)::BIGINT AS took
    FROM active
)
SELECT week_start, week_end, open_count, aged_open_count, weekly_received, weekly_actioned, weekly_gap,
       weekly_net_change,
       (((200 * weekly_actioned + owners) // (2 * owners)) * 0.01)::DECIMAL(18, 2) AS avg_actioned_per_owner,
       if(weekly_gap > 0 AND weekly_actioned > 0, ceil(weekly_gap * owners / weekly_actioned), 0)::BIGINT AS people_needed,
       (((2 * took + resolved) // (2 * resolved)) * 0.01)::DECIMAL(18, 2) AS avg_resolution_days
FROM sla_weekly_flow, figures
