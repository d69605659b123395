-- The positive counts of the roster's invoices, per day.
WITH counted AS (
    SELECT extraction_date, ['manual', 'csv', 'envoy'][is_csv + 1] AS work_type, entry_date, team_member,
           '' AS total, coalesce(nullif(country, ''), 'Other') AS country,
           nullif(document_type, '') AS document_type, if(is_reversal != 0, '', NULL) AS reversal,
           if(document_type IN ('KG', 'ST', '1R'), '', NULL) AS credit_note
    FROM invoices SEMI JOIN team_members USING (team_member)
    WHERE is_csv IN (0, 1, 2)
)
SELECT *, count(*) AS doc_count
FROM (UNPIVOT counted ON total, country, document_type, reversal, credit_note INTO NAME measure VALUE label)
GROUP BY ALL
