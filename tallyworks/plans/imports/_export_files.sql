-- Every file with the system and date in its name, and whether it lies where exports are sought.
WITH files AS (
    SELECT folder, file_name, count(*) AS row_count,
           regexp_extract(file_name, '(?i)^(SYS-[A-D]|UK)_(\d\d_\d\d_\d{4})\.xlsx$', ['s', 'd']) AS named
    FROM erp_rows
    GROUP BY folder, file_name
)
SELECT folder, file_name, row_count, try_strptime(named.d, '%d_%m_%Y')::DATE AS extraction_date,
       CASE WHEN extraction_date IS NOT NULL THEN upper(named.s) END AS source_system,
       extraction_date IS NOT NULL
           AND regexp_full_match(folder, 'incoming|archive/[^/]+/[^/]+') AS is_candidate
FROM files
