-- uses: _day_counts, _slices
SELECT * EXCLUDE (doc_count), sum(doc_count)::BIGINT AS doc_count
FROM (
    SELECT * EXCLUDE (entry_date) FROM _day_counts
    UNION ALL
    SELECT extraction_date, work_type, team_member, 'total', '', 0 FROM _slices, team_members
)
GROUP BY ALL
