SELECT * FROM absences WHERE deleted_at IS NOT NULL OR origin = 'calendar'
