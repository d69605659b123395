SELECT * FROM invoices WHERE extraction_date = (SELECT max(extraction_date) FROM invoices)
