SELECT invoice_id, reference, entry_date, posting_date, document_date, team_member, vendor_name,
       supplier_number, company_code, country, coalesce(payment_block, '') AS payment_block,
       document_type, is_csv, extraction_date, source_system, amount, document_number, is_reversal
FROM invoices
