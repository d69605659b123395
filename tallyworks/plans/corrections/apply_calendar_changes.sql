-- uses: scan_calendar_changes
WITH latest AS (
    SELECT * FROM scan_calendar_changes
    QUALIFY row_number() OVER (PARTITION BY team_member, absence_date
                               ORDER BY file_name DESC, file_id DESC, op, entry_no DESC) = 1
), added AS (
    SELECT * FROM latest WHERE op = 'add'
), ever_deleted AS (
    SELECT team_member, absence_date FROM absences WHERE deleted_at IS NOT NULL
    UNION SELECT team_member, absence_date FROM scan_calendar_changes WHERE op = 'delete'
)
SELECT team_member, absence_date, week_start, false AS is_deleted, absence_type, origin
FROM absences
ANTI JOIN ever_deleted USING (team_member, absence_date)
ANTI JOIN added USING (team_member, absence_date, week_start)
QUALIFY absence_id = max(absence_id) OVER (PARTITION BY team_member, absence_date, week_start)
UNION ALL
SELECT team_member, absence_date, week_start, false, absence_type, 'calendar' FROM added
UNION ALL
SELECT team_member, absence_date, NULL, true, NULL, NULL
FROM ever_deleted ANTI JOIN added USING (team_member, absence_date)
