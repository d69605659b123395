-- uses: classify_invoices, import_window
WITH inside AS (
    SELECT * FROM classify_invoices JOIN import_window USING (extraction_date)
    WHERE entry_date BETWEEN week_start AND week_end
), grains AS (
    SELECT extraction_date, 'member_country' AS grain, team_member, country, is_csv, is_reversal FROM inside
    UNION ALL SELECT extraction_date, 'member', team_member, NULL, is_csv, is_reversal FROM inside
    UNION ALL SELECT extraction_date, 'total', NULL, NULL, is_csv, is_reversal FROM inside
    UNION ALL SELECT extraction_date, 'before_window', NULL, NULL, is_csv, is_reversal FROM classify_invoices
)
SELECT extraction_date, grain, team_member, country, count(*) AS total,
       count(*) FILTER (is_csv = 0) AS manual, count(*) FILTER (is_csv = 1) AS csv,
       count(*) FILTER (is_csv = 2) AS envoy, count(*) FILTER (is_reversal = 1) AS reversals
FROM grains
GROUP BY ALL
