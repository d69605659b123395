-- uses: _member_totals
WITH active AS (
    SELECT team_member, coalesce(daily_target, 100) AS daily_target FROM team_members WHERE NOT is_former
)
SELECT extraction_date, team_member, total, daily_target, working_days,
       CASE WHEN daily_target > 0 THEN total / (daily_target * working_days) END AS attainment
FROM _member_totals JOIN active USING (team_member)
