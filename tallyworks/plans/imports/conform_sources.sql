-- uses: extract_select
WITH headings(field, "SYS-A", "SYS-B", "SYS-C", "SYS-D", "UK") AS (VALUES
    ('document_type', 'Document Type', 'Document type', 'Document Type', 'Document Type', 'Journal Entry Type'),
    ('entry_date', NULL, 'Entry Date', 'Entry Date', 'Entry Date', NULL),
    ('posting_date', 'Posting Date', 'Posting Date', 'Posting Date', 'Posting Date', 'Posting Date'),
    ('document_date', 'Document Date', 'Document Date', 'Document Date', 'Document Date', 'Journal Entry Date'),
    ('user_id', 'User Name', 'User Name', 'User name', 'User name', 'Journal Entry Created By'),
    ('vendor_name', 'Vendor Account: Name 1', 'Text', 'Vendor Name 1', 'Name 1', 'Supplier Name'),
    ('supplier_number', 'Supplier', 'Account', 'Vendor', 'Supplier', 'Supplier'),
    ('document_number', 'Document Number', 'Document Number', 'Document Number', 'Document Number', 'Journal Entry'),
    ('company_code', 'Company Code', 'Company Code', 'Company Code', 'Company Code', 'Company Code'),
    ('amount', 'Company Code Currency Value', 'Amount in Doc. Curr.', 'Amount in local currency', 'Amount in doc. curr.', 'Amount (Tran Cur.)'),
    ('reference', 'Reference', 'Reference', 'Reference', 'Reference', 'Reference'),
    ('session_name', 'Session Name', NULL, 'Session name', 'Session name', NULL),
    ('payment_block', 'Payment Block', 'Payment block', NULL, 'Payment Block', 'Item Payment Block')
), mapping AS (
    UNPIVOT headings ON COLUMNS(* EXCLUDE (field)) INTO NAME source_system VALUE heading
), chosen_rows AS (
    SELECT row_id, extraction_date, source_system, cells
    FROM erp_rows JOIN extract_select USING (folder, file_name)
    WHERE status = 'chosen'
), found AS (
    SELECT row_id, field, first(cell_text ORDER BY cell_no) AS raw
    FROM (SELECT *, unnest(cells, recursive := true), generate_subscripts(cells, 1) AS cell_no FROM chosen_rows)
    JOIN mapping USING (source_system, heading)
    GROUP BY row_id, field
), cleaned AS (
    SELECT row_id, field, regexp_replace(raw, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS text,
           CASE WHEN field = 'user_id' THEN upper(nullif(replace(text, chr(160), ''), 'nan'))
                WHEN field IN ('document_number', 'supplier_number', 'company_code')
                    THEN nullif(nullif(regexp_replace(text, '\.0$', ''), 'None'), 'nan')
                WHEN field LIKE '%date'
                    THEN regexp_extract(text, '^(\d{4}-\d\d-\d\d)( ([01]\d|2[0-3])(:[0-5]\d){2})?$', 1)
                WHEN field = 'amount' THEN regexp_extract(text, '^[+-]?\d+(\.\d+)?$')
                ELSE raw END AS value
    FROM found
), by_row AS (
    SELECT row_id, map(list(field), list(value)) AS v FROM cleaned GROUP BY row_id
)
SELECT row_id, extraction_date, source_system, v['document_type'] AS document_type,
       try_cast(CASE WHEN source_system = 'SYS-B' OR map_contains(v, 'entry_date')
                     THEN v['entry_date'] ELSE v['posting_date'] END AS DATE) AS entry_date,
       try_cast(v['posting_date'] AS DATE) AS posting_date,
       try_cast(v['document_date'] AS DATE) AS document_date,
       coalesce(v['user_id'], '') AS user_id, v['vendor_name'] AS vendor_name,
       v['supplier_number'] AS supplier_number, v['document_number'] AS document_number,
       v['company_code'] AS company_code, try_cast(v['amount'] AS DECIMAL(18, 2)) AS amount,
       v['reference'] AS reference, v['session_name'] AS session_name,
       v['payment_block'] AS payment_block
FROM chosen_rows LEFT JOIN by_row USING (row_id)
