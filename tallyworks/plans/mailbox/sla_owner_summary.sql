-- uses: sla_resolution_time
WITH owners AS (
    SELECT credited AS owner_name, count(*) FILTER (kind = 'open') AS open_count,
           count(DISTINCT email_key) FILTER (received_at::DATE BETWEEN '2025-07-28' AND '2025-08-01') AS received,
           count(DISTINCT email_key) FILTER (actioned_at::DATE BETWEEN '2025-07-28' AND '2025-08-01') AS actioned,
           count(DISTINCT (email_key, date_trunc('week', actioned_at))) FILTER (kind = 'action') AS email_weeks,
           count(DISTINCT date_trunc('week', actioned_at)) AS weeks
    FROM _mailbox_rows
    GROUP BY credited
), paced AS (
    SELECT *, received - actioned AS weekly_gap,
           CASE WHEN actioned > 0 THEN actioned WHEN weeks > 0 THEN email_weeks
                ELSE (SELECT count(*) FROM sla_resolution_time) END AS emails,
           CASE WHEN actioned > 0 THEN 1 WHEN weeks > 0 THEN weeks
                ELSE greatest(count(*) FILTER (open_count + actioned > 0) OVER (), 1) END AS per
    FROM owners
), resolved AS (
    SELECT owner_name, ((200 * sum(resolution_days))::BIGINT + count(*)) // (2 * count(*)) AS hundredths
    FROM sla_resolution_time GROUP BY owner_name
)
SELECT owner_name, open_count, received, actioned, weekly_gap,
       (((200 * emails + per) // (2 * per)) * 0.01)::DECIMAL(18, 2) AS throughput,
       (coalesce(hundredths, 0) * 0.01)::DECIMAL(18, 2) AS avg_resolution_days,
       if(weekly_gap > 0 AND emails > 0, ceil(weekly_gap * per / emails), 0)::BIGINT AS people_needed,
       row_number() OVER (ORDER BY open_count DESC, weekly_gap DESC, owner_name) AS sort_no
FROM paced LEFT JOIN resolved USING (owner_name)
