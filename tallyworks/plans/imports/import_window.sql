-- uses: classify_invoices
WITH spans AS (
    SELECT extraction_date, min(entry_date) AS lo, max(entry_date) AS hi,
           lo IS NULL OR (lo <= extraction_date - 7 AND hi >= extraction_date - 1) AS is_full
    FROM classify_invoices
    GROUP BY extraction_date
)
SELECT extraction_date,
       if(is_full, extraction_date - 7, lo) AS week_start,
       if(is_full, extraction_date - 1, hi) AS week_end
FROM spans
