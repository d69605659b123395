WITH documents AS (
    SELECT date_trunc('month', entry_date)::DATE AS entry_month, company_code,
           CASE is_csv WHEN 0 THEN 'manual' WHEN 1 THEN 'csv' WHEN 2 THEN 'envoy' END AS work_type,
           if(entry_date < document_date, 0, entry_date - document_date)::INTEGER AS age
    FROM invoices
    QUALIFY document_number IS NULL OR 1 = row_number() OVER (
        PARTITION BY source_system, document_number, supplier_number, posting_date
        ORDER BY extraction_date DESC, invoice_id)
)
SELECT entry_month, company_code, work_type, count(*) AS doc_count,
       count(*) - count(age) AS undated_count,
       (((200 * sum(age) + count(age)) // (2 * count(age)))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS avg_age_days,
       list(age ORDER BY age NULLS LAST)[(count(age) + 1) // 2] AS median_age_days,
       list(age ORDER BY age NULLS LAST)[(9 * count(age) + 9) // 10] AS p90_age_days,
       max(age) AS max_age_days
FROM documents
GROUP BY ALL
