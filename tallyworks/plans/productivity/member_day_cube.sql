-- uses: _day_counts
SELECT * EXCLUDE (doc_count), sum(doc_count)::BIGINT AS doc_count
FROM (
    SELECT * FROM _day_counts
    UNION ALL
    SELECT days.*, team_member, 'total', '', 0
    FROM (SELECT DISTINCT extraction_date, work_type, entry_date FROM _day_counts) days, team_members
)
GROUP BY ALL
