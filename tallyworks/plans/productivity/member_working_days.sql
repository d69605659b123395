-- uses: _extractions
SELECT extraction_date, m.team_member, e.week_start,
       (count(absence_id) - count(*) FILTER (absence_type = 'Half Day') / 2)::DOUBLE AS absent_days,
       greatest(5 - absent_days, 1) AS working_days
FROM _extractions e CROSS JOIN team_members m
LEFT JOIN absences a
    ON a.team_member = m.team_member AND a.week_start = e.week_start AND a.deleted_at IS NULL
GROUP BY extraction_date, m.team_member, e.week_start
