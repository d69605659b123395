-- uses: quarantine_change_files
SELECT * EXCLUDE (is_sound) FROM _calendar_entries
WHERE file_id IN (SELECT file_id FROM quarantine_change_files WHERE verdict = 'accepted')
