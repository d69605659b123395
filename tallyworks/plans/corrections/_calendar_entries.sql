-- uses: _change_entries
SELECT file_id, op, entry_no, file_name, v['member'] AS team_member,
       CASE WHEN regexp_full_match(v['date'], '\d{5}') THEN DATE '1899-12-30' + try_cast(v['date'] AS INT)
            WHEN regexp_full_match(v['date'], '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
                THEN try_strptime(v['date'], ['%Y-%m-%d', '%d/%m/%Y'])::DATE END AS absence_date,
       date_trunc('week', absence_date + 3)::DATE - 3 AS week_start,
       if(op = 'add', v['type'], NULL) AS absence_type, created_by,
       v['member'] IN (SELECT team_member FROM team_members) AND absence_date IS NOT NULL
           AND (op = 'delete' OR v['type'] IN ('Holiday', 'Sickness', 'Other', 'Half Day')) AS is_sound
FROM _change_entries
WHERE kind = 'calendar'
