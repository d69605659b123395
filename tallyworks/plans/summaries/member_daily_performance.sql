SELECT team_member, entry_date, count(*) AS total, count(*) FILTER (is_csv = 0) AS manual,
       count(*) FILTER (is_csv = 1) AS csv, count(*) FILTER (is_csv = 2) AS envoy
FROM invoices
WHERE extraction_date = DATE '2025-07-04'
GROUP BY ALL
