-- uses: _export_files
SELECT folder, file_name, source_system, extraction_date,
       CASE WHEN NOT is_candidate THEN 'ignored'
            WHEN row_number() OVER (
                PARTITION BY is_candidate, extraction_date, source_system
                ORDER BY folder = 'incoming', folder DESC, file_name DESC) = 1 THEN 'chosen'
            ELSE 'superseded' END AS status,
       row_count
FROM _export_files
