SELECT extraction_date, min(week_start) AS week_start, min(week_end) AS week_end
FROM invoices
GROUP BY extraction_date
