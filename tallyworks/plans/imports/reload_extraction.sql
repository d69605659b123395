WITH erp_rows AS (
    -- The date's files, without the archived ones of a system that has an incoming one.
    SELECT * FROM erp_rows
    WHERE file_name LIKE '%04_07_2025%'
    QUALIFY (folder = 'incoming') = bool_or(folder = 'incoming') OVER (PARTITION BY lower(file_name))
), reloaded AS (
    SELECT * FROM invoices
    WHERE extraction_date NOT IN (SELECT extraction_date FROM ${extract_select} WHERE status = 'chosen')
    UNION ALL BY NAME
    SELECT * FROM ${load_extractions}
)
SELECT extraction_date, source_system, team_member, count(*) AS total,
       count(*) FILTER (is_csv = 0) AS manual, count(*) FILTER (is_csv = 1) AS csv,
       count(*) FILTER (is_csv = 2) AS envoy, count(original_team_member) AS reassigned,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM reloaded
GROUP BY ALL
