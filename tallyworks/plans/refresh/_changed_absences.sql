-- uses: apply_calendar_changes
-- The absences after the calendar files, in the shape of the stored table.
SELECT *, row_number() OVER () AS absence_id, if(is_deleted, TIMESTAMP 'epoch', NULL) AS deleted_at
FROM apply_calendar_changes
