SELECT week_start, team_member, count(*) AS absence_count, min(absence_date) AS first_date,
       max(absence_date) AS last_date, string_agg(entry, ';' ORDER BY entry) AS entries
FROM (SELECT *, concat(absence_date, '|', absence_type, '|', origin) AS entry FROM absences)
WHERE deleted_at IS NULL
GROUP BY ALL
