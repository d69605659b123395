SELECT source_system, document_number, supplier_number, posting_date,
       count(DISTINCT extraction_date) AS extraction_count,
       min(extraction_date) AS first_extraction, max(extraction_date) AS last_extraction,
       count(*) AS row_count, count(DISTINCT team_member) AS member_count
FROM invoices
WHERE document_number IS NOT NULL
GROUP BY ALL
HAVING extraction_count > 1
