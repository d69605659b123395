-- uses: _transfer_steps
SELECT DISTINCT override_id, extraction_date, moved_daily, moved_weekly FROM _transfer_steps WHERE step > 0
