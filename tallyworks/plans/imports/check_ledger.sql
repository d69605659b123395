-- A folder of input tables has no ledger, so every stored extraction lacks its row.
SELECT extraction_date, NULL::DATE AS week_start, NULL::DATE AS week_end, NULL::BIGINT AS ledger_rows,
       count(*) AS stored_rows, min(entry_date) AS first_entry, max(entry_date) AS last_entry,
       sum(amount)::DECIMAL(28, 2) AS total_amount, 'no_ledger' AS status, false AS is_latest
FROM invoices
GROUP BY extraction_date
