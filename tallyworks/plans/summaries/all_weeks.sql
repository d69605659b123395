SELECT extraction_date, week_start, week_end FROM invoices GROUP BY ALL
