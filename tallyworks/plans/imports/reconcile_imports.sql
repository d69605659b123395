-- uses: import_ledger
WITH stored AS (
    SELECT extraction_date, count(*) AS n, min(entry_date) AS first_entry, max(entry_date) AS last_entry
    FROM invoices GROUP BY ALL
)
SELECT extraction_date, week_start, week_end, total_rows AS ledger_rows,
       coalesce(n, 0) AS stored_rows, first_entry, last_entry,
       CASE WHEN total_rows IS NULL THEN 'no_ledger' WHEN total_rows = stored_rows THEN 'match'
            WHEN stored_rows = 0 THEN 'not_stored' ELSE 'differs' END AS status,
       extraction_date IS NOT DISTINCT FROM (SELECT max(extraction_date) FROM import_ledger) AS is_latest
FROM import_ledger FULL JOIN stored USING (extraction_date)
