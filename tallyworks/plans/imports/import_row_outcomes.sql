-- uses: extract_select, load_extractions
SELECT folder, file_name,
       CASE WHEN status != 'chosen' THEN status || '_file'
            WHEN c.row_id IS NULL THEN 'not_team'
            WHEN c.entry_date IS NULL THEN 'no_entry_date'
            WHEN c.entry_date NOT BETWEEN w.week_start AND w.week_end THEN 'outside_window'
            WHEN l.row_id IS NULL THEN 'duplicate'
            ELSE 'loaded' END AS outcome,
       count(*) AS row_count, min(r.row_id) AS first_row_id
FROM erp_rows r
JOIN extract_select f USING (folder, file_name)
LEFT JOIN import_window w ON w.extraction_date = f.extraction_date
LEFT JOIN classify_invoices c ON c.row_id = r.row_id
LEFT JOIN load_extractions l ON l.row_id = r.row_id
GROUP BY ALL
