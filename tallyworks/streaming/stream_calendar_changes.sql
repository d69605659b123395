-- uses: apply_calendar_changes
SELECT * FROM apply_calendar_changes
