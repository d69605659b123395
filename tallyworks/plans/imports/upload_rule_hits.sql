-- uses: conform_sources, _logins
WITH rules AS (
    SELECT DISTINCT 'supplier' AS rule_kind, company_code, rule.supplier_number,
           rule.reference_prefix AS rule_text
    FROM (SELECT company_code, unnest(upload_rules) AS rule FROM companies) WHERE rule IS NOT NULL
    UNION ALL SELECT 'session', NULL, NULL, unnest(['BULKLOAD', 'EDI_NIGHT'])
    UNION ALL SELECT 'vendor', NULL, NULL, unnest(['quorvex', 'zelmira freight', '^zelmira [a-z ]+ (ltd|gmbh)'])
), hits AS (
    SELECT u.*, document_type, count(*) OVER (PARTITION BY row_id) = 1 AS is_sole
    FROM conform_sources r JOIN _logins USING (source_system, user_id)
    JOIN rules u ON CASE rule_kind
        WHEN 'session' THEN regexp_replace(session_name, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') = rule_text
        WHEN 'vendor' THEN regexp_matches(lower(vendor_name), rule_text)
        ELSE u.company_code = r.company_code AND u.supplier_number = r.supplier_number
            AND (rule_text IS NULL OR starts_with(
                regexp_replace(reference, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), rule_text)) END
)
SELECT rule_kind, company_code, supplier_number, rule_text, count(is_sole) AS matched_rows,
       count(*) FILTER (is_sole) AS sole_rows, count(*) FILTER (is_sole AND document_type = '1H') AS envoy_rows
FROM (FROM hits UNION ALL BY NAME FROM rules)
GROUP BY ALL
