-- The invoices after 4 and 11 July were reloaded, with incoming files beating archived ones.
WITH erp_rows AS (
    SELECT * FROM erp_rows
    WHERE regexp_matches(file_name, '(04|11)_07_2025')
    QUALIFY (folder = 'incoming') = bool_or(folder = 'incoming') OVER (PARTITION BY lower(file_name))
)
SELECT * FROM invoices
WHERE extraction_date NOT IN (SELECT extraction_date FROM ${extract_select} WHERE status = 'chosen')
UNION ALL BY NAME
SELECT * FROM ${load_extractions}
