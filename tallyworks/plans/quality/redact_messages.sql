WITH logs AS (
    SELECT file_id, regexp_split_to_array(try(decode(file_bytes)), '\r?\n') AS lines
    FROM raw_files
    WHERE ends_with(file_name, '.log')
), redacted AS (
    SELECT *, regexp_replace(line, 'E:\\Profiles\\ovrana', '<USER_PROFILE>', 'gi') AS a,
           regexp_replace(a, 'D:\\Desk\\pack', '<PACK_ROOT>', 'gi') AS b,
           regexp_replace(b, 'VELDOMAR\\ovrana|VELDOMAR|ovrana', '<HOST_IDENTITY>', 'gi') AS c
    FROM (SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM logs)
)
SELECT file_id, line_no, regexp_replace(c, '(?s)(^|[^A-Za-z0-9])[A-Za-z]:[\\/].*', '\1<ABSOLUTE_PATH>') AS message
FROM redacted
WHERE line != ''
