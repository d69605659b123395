-- uses: _sheet_cells
WITH rules AS (
    SELECT row_no, dates[1] AS week_start, texts[2] AS day_list, texts[3] AS company_code,
           upper(texts[4]) AS rule_scope, texts[5] AS supplier_number, texts[6] AS from_member,
           texts[7] AS to_member,
           nullif(try_cast(regexp_extract(texts[8], '^\+?(\d+)(\.\d+)?$', 1) AS BIGINT), 0) AS invoice_cap
    FROM _sheet_cells
    WHERE sheet = 'Overrides' AND row_no >= 9 AND list_count(texts) > 0
)
SELECT *, concat_ws(',',
    if(week_start IS NOT NULL, NULL, 'week'),
    if(to_member IN (SELECT team_member FROM team_members), NULL, 'to_member'),
    if(company_code IN (SELECT company_code FROM companies), NULL, 'company'),
    if(rule_scope IN ('ALL', 'SUPPLIER'), NULL, 'scope'),
    if(rule_scope = 'SUPPLIER' AND supplier_number IS NULL, 'supplier', NULL),
    if(upper(day_list) = 'FULL WEEK' OR regexp_full_match(day_list || ',',
        '[,\s\pZ]*((Mon|Tue|Wed|Thu|Fri)[\s\pZ]*,[,\s\pZ]*)+'), NULL, 'days'),
    if(from_member IS NULL OR from_member IN (SELECT team_member FROM team_members), NULL, 'from_member')
) AS errors
FROM rules
