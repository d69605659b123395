SELECT country, count(*) AS total, sum(amount)::DECIMAL(28, 2) AS total_amount,
       row_number() OVER (ORDER BY count(*) DESC, country NULLS FIRST) AS sort_no
FROM invoices
WHERE extraction_date = DATE '2025-07-04'
GROUP BY country
