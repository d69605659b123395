-- uses: transferred_cubes, member_working_days
WITH weekly AS (
    SELECT extraction_date, team_member,
           sum(doc_count) FILTER (measure = 'total') AS total,
           sum(doc_count) FILTER (measure = 'total' AND work_type = 'manual') AS manual,
           sum(doc_count) FILTER (measure = 'total' AND work_type = 'csv') AS csv,
           sum(doc_count) FILTER (measure = 'total' AND work_type = 'envoy') AS envoy,
           sum(doc_count) FILTER (measure = 'reversal') AS reversal_count,
           sum(doc_count) FILTER (measure = 'credit_note') AS credit_note_count
    FROM transferred_cubes
    WHERE entry_date IS NULL
    GROUP BY ALL
)
SELECT extraction_date, team_member, working_days,
       coalesce(COLUMNS('^(total|manual|csv|envoy|.*_count)$'), 0)::BIGINT AS "\1"
FROM member_working_days LEFT JOIN weekly USING (extraction_date, team_member)
