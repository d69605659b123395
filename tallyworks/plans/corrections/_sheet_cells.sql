-- Each row's trimmed cells, null if blank, and the same cells read as dates.
SELECT row_no, sheet, texts,
       list_transform(texts, lambda t: CASE
           WHEN regexp_full_match(t, '\d{5}') THEN DATE '1899-12-30' + try_cast(t AS INT)
           WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
               THEN try_strptime(t, ['%Y-%m-%d', '%d/%m/%Y'])::DATE END) AS dates
FROM (
    SELECT *, list_transform(cells, lambda c:
        nullif(regexp_replace(c, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '')) AS texts
    FROM sheet_rows
)
