SELECT count(*) AS total_invoices, count(DISTINCT team_member) AS active_members,
       count(DISTINCT entry_date) AS working_days,
       ((20 * total_invoices + working_days) // nullif(2 * working_days, 0)) / 10 AS daily_avg,
       sum((is_csv = 0)::INT)::BIGINT AS manual_total, sum((is_csv = 1)::INT)::BIGINT AS csv_total,
       sum((is_csv = 2)::INT)::BIGINT AS envoy_total
FROM invoices
WHERE extraction_date = DATE '2025-07-04'
