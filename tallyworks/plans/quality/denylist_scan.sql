-- uses: _text_cells
WITH matched AS (
    SELECT table_name, column_name, lower(text) AS folded,
           unnest(['token', 'token', 'token', 'fragment', 'fragment']) AS term_kind,
           unnest([1, 2, 3, 1, 2]) AS class_no,
           unnest([regexp_matches(folded, '(^|[^a-z0-9])zq($|[^a-z0-9])'),
                   contains(regexp_replace(folded, '[^a-z0-9\r\n]', '', 'g'), 'vantorix'),
                   regexp_matches(folded, '(^|[^a-z0-9])ombrel kest($|[^a-z0-9])'),
                   contains(folded, 'ledger-vault'),
                   contains(folded, '.corp.invalid')]) AS is_match
    FROM _text_cells
)
SELECT table_name, column_name, term_kind, class_no, count(*) AS cell_count
FROM matched
WHERE is_match
GROUP BY ALL
