-- uses: conform_sources, _logins
WITH postings AS (
    SELECT r.*, team_member FROM conform_sources r JOIN _logins USING (source_system, user_id)
)
SELECT * FROM ${_classified}
