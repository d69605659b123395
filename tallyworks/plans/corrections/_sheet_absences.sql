-- uses: _sheet_cells
SELECT row_no, dates[1] AS week_start, texts[2] AS team_member, dates[3] AS absence_date, texts[4] AS absence_type
FROM _sheet_cells
WHERE sheet = 'Absences' AND row_no >= 2 AND dates[1] IS NOT NULL AND dates[3] IS NOT NULL
  AND texts[2] IN (SELECT team_member FROM team_members)
  AND texts[4] IN ('Holiday', 'Sickness', 'Other', 'Half Day')
