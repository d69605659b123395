-- uses: _snapshot_routes
-- One row per record and field of its list, as text and, where it applies, as a number or time.
WITH wanted AS (
    SELECT row_id, file_name, list_name, modified_at, field, is_required, aliases
    FROM snapshot_rows JOIN _snapshot_routes USING (file_name) JOIN _list_fields USING (list_name)
    WHERE cells IS NOT NULL
), cells AS (
    SELECT row_id, regexp_replace(lower(heading), '[^a-z0-9]', '', 'g') AS folded, cell_text, cell_no
    FROM (SELECT row_id, unnest(cells, recursive := true), generate_subscripts(cells, 1) AS cell_no FROM snapshot_rows)
), found AS (
    SELECT row_id, field, first(cell_text ORDER BY list_position(aliases, folded), cell_no DESC) AS raw
    FROM wanted JOIN cells USING (row_id)
    WHERE list_contains(aliases, folded)
    GROUP BY row_id, field
), texts AS (
    SELECT *, regexp_replace(regexp_replace(coalesce(raw, ''), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'),
                             '(?i)^(nan|nat|none)$', '') AS text,
           regexp_extract(text, '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?:(:\d\d)(?:\.\d+)?)?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?$',
                          ['day', 'clock', 'seconds', 'zone']) AS iso
    FROM wanted LEFT JOIN found USING (row_id, field)
), typed AS (
    SELECT *, if(text = '', 0, try_cast(regexp_extract(text, '^([+-]?\d+)(\.\d+)?$', 1) AS BIGINT)) AS number,
           CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}( \d\d:\d\d(:\d\d)?)?')
                THEN try_strptime(text, ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S'])
                ELSE try_strptime(trim(concat(iso.day, ' ', iso.clock, iso.seconds)),
                                  ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
                     - to_minutes(coalesce(try_cast(iso.zone[1:3] AS INT) * 60
                                           + try_cast(iso.zone[1] || iso.zone[5:6] AS INT), 0)) END AS moment
    FROM texts
)
SELECT row_id, file_name, list_name, field, text, number,
       if(field = 'source_updated_at' AND text = '', date_trunc('second', modified_at), moment) AS moment,
       strftime(moment, '%Y-%m-%dT%H:%M:%S') || if(iso.zone != '', 'Z', '') AS canonical,
       CASE WHEN text = '' THEN is_required
            WHEN regexp_matches(field, '_(count|change)$') THEN number IS NULL
            WHEN regexp_matches(field, '_(at|date|start|end)$') THEN moment IS NULL
            ELSE false END AS is_bad
FROM typed
