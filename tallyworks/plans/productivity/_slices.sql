-- uses: _extractions
SELECT DISTINCT extraction_date, ['manual', 'csv', 'envoy'][is_csv + 1] AS work_type, e.week_start, e.week_end
FROM invoices JOIN _extractions e USING (extraction_date)
WHERE is_csv IN (0, 1, 2)
