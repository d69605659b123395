-- The rows of a table named postings, with their country, work type and reversal flag.
WITH rules AS (
    SELECT company_code, unnest(upload_rules, recursive := true) FROM companies
), coded AS (
    SELECT r.*, coalesce(country, 'Other') AS country,
           CASE WHEN regexp_full_match(session_name, '[\s\pZ\v\x85]*(BULKLOAD|EDI_NIGHT)[\s\pZ\v\x85]*')
                  OR regexp_matches(lower(vendor_name), 'quorvex|zelmira freight')
                  OR EXISTS (
                      SELECT 1 FROM rules u
                      WHERE u.company_code = r.company_code AND u.supplier_number = r.supplier_number
                        AND (u.reference_prefix IS NULL OR starts_with(
                            regexp_replace(r.reference, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'),
                            u.reference_prefix)))
                THEN 1 WHEN document_type = '1H' THEN 2 ELSE 0 END AS is_csv,
           CASE WHEN amount > 0 AND document_type IN ('KR', 'RE', 'RB', '1H', '1H-CSV')
                THEN 1 ELSE 0 END AS is_reversal
    FROM postings r
    LEFT JOIN companies USING (company_code)
)
SELECT * REPLACE (if(is_csv = 1 AND document_type = '1H', '1H-CSV', document_type) AS document_type)
FROM coded
