SELECT extraction_date, week_start, week_end, country, count(*) AS total,
       count(*) FILTER (is_csv = 0) AS manual, count(*) FILTER (is_csv = 1) AS csv,
       count(*) FILTER (is_csv = 2) AS envoy, sum(amount)::DECIMAL(28, 2) AS total_amount,
       count(DISTINCT team_member) AS members_active
FROM invoices
GROUP BY ALL
