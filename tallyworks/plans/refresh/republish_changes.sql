-- Four whole publications, each set beside the one before it.
WITH reloaded AS MATERIALIZED ${_reloaded_invoices},
credited AS MATERIALIZED ${_changed_overrides},
refreshed AS MATERIALIZED (WITH absences AS ${purge_legacy_absences} FROM ${_changed_absences}),
publications AS MATERIALIZED (
    SELECT 0 AS update_no, * FROM ${publish_marts}
    UNION ALL (WITH invoices AS (FROM reloaded) SELECT 1, * FROM ${publish_marts})
    UNION ALL (
        WITH invoices AS (FROM reloaded), credit_overrides AS (FROM credited)
        SELECT 2, * FROM ${publish_marts}
    ) UNION ALL (
        WITH invoices AS (FROM reloaded), credit_overrides AS (FROM credited),
             absences AS (FROM refreshed)
        SELECT 3, * FROM ${publish_marts}
    )
)
SELECT update_no, extraction_date, work_type, team_member,
       CASE WHEN o.tier IS NULL THEN 'added' WHEN n.tier IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       o.week_start AS old_week_start, n.week_start, o.tier AS old_tier, n.tier,
       o.weekly_total AS old_weekly_total, n.weekly_total,
       o.daily_total AS old_daily_total, n.daily_total,
       o.working_days AS old_working_days, n.working_days
FROM (SELECT * REPLACE (update_no + 1 AS update_no) FROM publications WHERE update_no < 3) o
FULL JOIN (FROM publications WHERE update_no > 0) n
    USING (update_no, extraction_date, work_type, team_member)
WHERE (o.week_start, o.tier, o.weekly_total, o.daily_total, o.working_days)
    IS DISTINCT FROM (n.week_start, n.tier, n.weekly_total, n.daily_total, n.working_days)
