-- uses: transferred_cubes
WITH counts AS (
    SELECT CASE WHEN measure = 'total' THEN 'all'
                WHEN measure = 'country' AND label = 'Ostrevia' THEN 'country'
                WHEN measure = 'document_type' AND label = 'KR' AND work_type = 'manual' THEN 'type'
           END AS setting, team_member, work_type, entry_date, doc_count
    FROM transferred_cubes
    UNION ALL
    SELECT 'both', team_member, ['manual', 'csv', 'envoy'][is_csv + 1], entry_date, 1
    FROM invoices WHERE country = 'Ostrevia' AND document_type = 'KR' AND is_csv IN (0, 1, 2)
), in_period AS (
    SELECT * FROM counts WHERE entry_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
)
SELECT setting, team_member, coalesce(sum(doc_count), 0)::BIGINT AS total,
       sum(if(work_type = 'manual', doc_count, 0))::BIGINT AS manual,
       sum(if(work_type = 'csv', doc_count, 0))::BIGINT AS csv,
       sum(if(work_type = 'envoy', doc_count, 0))::BIGINT AS envoy
FROM (SELECT unnest(['all', 'country', 'type', 'both']) AS setting, team_member FROM team_members)
LEFT JOIN in_period USING (setting, team_member)
GROUP BY setting, team_member
