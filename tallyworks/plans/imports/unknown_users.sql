-- uses: conform_sources, _logins
SELECT extraction_date, source_system, user_id, count(*) AS row_count
FROM conform_sources ANTI JOIN _logins USING (source_system, user_id)
WHERE user_id != ''
GROUP BY ALL
HAVING count(*) >= 10
