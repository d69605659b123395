-- uses: _member_totals
SELECT *, lag(member_rank) OVER (PARTITION BY team_member ORDER BY extraction_date) AS previous_rank,
       ['up', 'same', 'down'][sign(member_rank - previous_rank) + 2] AS movement
FROM (
    SELECT extraction_date, team_member, total,
           rank() OVER (PARTITION BY extraction_date ORDER BY total DESC) AS member_rank
    FROM _member_totals
)
