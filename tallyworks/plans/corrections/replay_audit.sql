-- uses: scan_calendar_changes, normalize_credit_overrides
WITH events AS (
    SELECT file_id, 'calendar' AS kind, op, (
        SELECT if(e.op = 'delete', bool_and(deleted_at IS NOT NULL),
                  bool_or(deleted_at IS NULL AND origin = 'calendar' AND a.absence_type = e.absence_type))
        FROM absences a WHERE a.team_member = e.team_member AND a.absence_date = e.absence_date) AS is_applied
    FROM scan_calendar_changes e
    UNION ALL
    SELECT file_id, 'credit', op, EXISTS (
        SELECT 1 FROM credit_overrides o
        WHERE o.override_id = e.override_id AND (o.deleted_at IS NULL) = (e.op = 'add'))
    FROM normalize_credit_overrides e
)
SELECT file_id, kind, count(*) FILTER (op = 'add') AS add_count, count(*) FILTER (op = 'delete') AS delete_count,
       count(*) FILTER (is_applied IS NOT true) AS unapplied_count, unapplied_count > 0 AS needs_apply
FROM events JOIN change_files USING (file_id)
WHERE folder = 'processed'
GROUP BY file_id, kind
