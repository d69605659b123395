-- uses: conform_sources, _logins
SELECT extraction_date, document_type, count(*) AS row_count
FROM conform_sources SEMI JOIN _logins USING (source_system, user_id)
WHERE document_type NOT IN ('KR', 'KG', 'RE', 'RB', '1H', '1H-CSV', '1P', 'ZP', 'K1', 'KZ', 'KA', 'ST', '1R')
GROUP BY ALL
