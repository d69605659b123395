-- uses: _member_totals, week_index
WITH headers AS (
    SELECT *, list(work_type) OVER (PARTITION BY extraction_date) AS present
    FROM week_index
    QUALIFY row_number() OVER (
        PARTITION BY extraction_date ORDER BY list_position(['manual', 'csv', 'envoy'], work_type)) = 1
)
SELECT extraction_date, team_member, week_start, week_end, label, h.working_days,
       if(list_contains(present, 'manual'), manual, NULL) AS manual,
       if(list_contains(present, 'csv'), csv, NULL) AS csv,
       if(list_contains(present, 'envoy'), envoy, NULL) AS envoy, reversal_count, credit_note_count
FROM _member_totals JOIN headers h USING (extraction_date)
