-- uses: _sheet_absences
SELECT week_start, team_member, absence_date, absence_type, origin
FROM absences ANTI JOIN _sheet_absences USING (week_start, team_member, absence_date)
WHERE deleted_at IS NULL
UNION ALL
SELECT week_start, team_member, absence_date, arg_max(absence_type, row_no), 'weekly_overrides'
FROM _sheet_absences
GROUP BY week_start, team_member, absence_date
