WITH absences AS ${purge_legacy_absences}
SELECT week_start, team_member, count(*) AS absence_count,
       sum(if(absence_type = 'Half Day', 0.5, 1))::DOUBLE AS absent_days,
       greatest(5 - absent_days, 1) AS working_days
FROM ${apply_calendar_changes}
WHERE NOT is_deleted
GROUP BY week_start, team_member
