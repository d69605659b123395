SELECT source_system, user_id, min(team_member) AS team_member
FROM (SELECT team_member, unnest(logins, recursive := true) FROM team_members)
GROUP BY source_system, user_id
