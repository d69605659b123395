-- uses: _member_totals
WITH emails AS (
    SELECT extraction_date, owner_name AS team_member, count(DISTINCT email_key) AS n
    FROM email_actions JOIN _extractions ON actioned_at::DATE BETWEEN week_start AND week_end
    GROUP BY ALL
)
SELECT extraction_date, team_member, total AS invoice_total, coalesce(n, 0) AS emails_actioned,
       working_days, (total + emails_actioned) / working_days AS work_per_day
FROM _member_totals LEFT JOIN emails USING (extraction_date, team_member)
