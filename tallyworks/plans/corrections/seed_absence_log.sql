-- uses: _sheet_absences
SELECT row_no, row_number() OVER (ORDER BY row_no) AS entry_no, team_member, absence_date, absence_type
FROM _sheet_absences
