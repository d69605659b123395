-- The true numbers that approx_supplier_counts estimates.
WITH placed AS (
    SELECT *, coalesce(nullif(country, ''), 'Other') AS place, date_trunc('month', entry_date)::DATE AS entry_month
    FROM invoices
)
SELECT place AS country, entry_month, count(*) AS row_count,
       count(DISTINCT supplier_number) AS approx_suppliers,
       count(DISTINCT (source_system, document_number)) FILTER (document_number IS NOT NULL) AS approx_documents
FROM placed
GROUP BY place, ROLLUP (entry_month)
