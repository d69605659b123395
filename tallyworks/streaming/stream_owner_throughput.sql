SELECT if(owner_name = '', 'Unassigned', owner_name) AS owner_name,
       date_trunc('week', actioned_at)::DATE AS week_start, count(*) AS action_count,
       count(DISTINCT email_key) AS emails_actioned, max(actioned_at) AS last_actioned_at
FROM email_actions
GROUP BY ALL
