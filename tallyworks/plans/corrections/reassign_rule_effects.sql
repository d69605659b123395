-- uses: _rule_steps
SELECT row_no, count(*) FILTER (was_taken) AS rows_updated, count(*) FILTER (was_moved) AS rows_moved,
       count(*) FILTER (is_final) AS rows_kept
FROM validate_reassignments LEFT JOIN _rule_steps ON last_rule = row_no
WHERE errors = ''
GROUP BY row_no
