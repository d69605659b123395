-- uses: _export_files, import_window
SELECT file_name, extraction_date, strftime(extraction_date, 'archive/%Y/%m') AS target_folder,
       EXISTS (SELECT 1 FROM _export_files a
               WHERE a.file_name = f.file_name
                 AND a.folder = strftime(f.extraction_date, 'archive/%Y/%m')) AS replaces_copy
FROM _export_files f SEMI JOIN import_window USING (extraction_date)
WHERE folder = 'incoming'
