-- uses: _text_cells
-- DuckDB has no look-around, so neighbours are matched too, and local links are removed first.
WITH matched AS (
    SELECT table_name, column_name,
           unnest(['replacement', 'control', 'del', 'mojibake', 'email', 'guid', 'url']) AS finding,
           unnest([
               contains(text, chr(65533)),
               regexp_matches(text, '[\x00-\x08\x0b\x0c\x0e-\x1f]'),
               contains(text, chr(127)),
               regexp_matches(text, '[\xc2\xc3][\x80-\xbf]|\xe2[\x80-\xbf]{2}|\xf0\x{178}|\x{fffd}'),
               regexp_matches(text, '[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2,}($|[^A-Za-z0-9.-])'),
               regexp_matches(text,
                   '(?i)(^|[^0-9a-f])[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}($|[^0-9a-f])'),
               regexp_matches(
                   regexp_replace(text, '(?i)://(?:127\.0\.0\.1($|[^0-9.])|localhost($|[^a-z0-9.-]))', ' \1\2', 'g'),
                   '(?i)https?://')
           ]) AS is_match
    FROM _text_cells
)
SELECT table_name, column_name, finding, count(*) AS cell_count
FROM matched
WHERE is_match
GROUP BY ALL
