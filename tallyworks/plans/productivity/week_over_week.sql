-- uses: _member_totals
SELECT extraction_date, team_member, total,
       lag(total) OVER (PARTITION BY team_member ORDER BY extraction_date) AS previous_total,
       total - previous_total AS total_change, total_change / nullif(previous_total, 0) AS change_ratio
FROM _member_totals
