-- uses: _day_counts, _transfer_steps
SELECT * EXCLUDE (doc_count), sum(doc_count)::BIGINT AS doc_count
FROM (
    SELECT * FROM _day_counts
    UNION ALL
    SELECT * REPLACE (NULL AS entry_date) FROM _day_counts
    UNION ALL
    SELECT extraction_date, work_type, entry_date, team_member, measure, label,
           arg_max(doc_count, step) - arg_min(doc_count, step)
    FROM _transfer_steps GROUP BY ALL
)
GROUP BY ALL
HAVING sum(doc_count) != 0
