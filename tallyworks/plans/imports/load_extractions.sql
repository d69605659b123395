-- uses: classify_invoices, import_window
SELECT row_id, extraction_date, week_start, week_end, c.* EXCLUDE (row_id, extraction_date)
FROM classify_invoices c JOIN import_window USING (extraction_date)
WHERE entry_date BETWEEN week_start AND week_end
QUALIFY row_id = min(row_id) OVER (
    PARTITION BY extraction_date, source_system, document_number, supplier_number, posting_date)
