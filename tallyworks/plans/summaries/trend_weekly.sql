SELECT extraction_date, min(week_start) AS week_start, min(week_end) AS week_end, count(*) AS total,
       count(*) FILTER (is_csv = 0) AS manual, count(*) FILTER (is_csv = 1) AS csv,
       count(*) FILTER (is_csv = 2) AS envoy, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM invoices
GROUP BY extraction_date
