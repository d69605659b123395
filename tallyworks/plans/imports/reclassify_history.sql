-- uses: _logins
WITH posted AS (
    SELECT * REPLACE (if(document_type = '1H-CSV', '1H', document_type) AS document_type)
    FROM invoices
), renewed AS (
    SELECT c.* REPLACE (
        if(original_team_member IS NULL, coalesce(l.team_member, c.team_member), c.team_member)
            AS team_member,
        if(original_team_member IS NULL, NULL, coalesce(l.team_member, original_team_member))
            AS original_team_member)
    FROM (WITH postings AS (SELECT * EXCLUDE (country, is_csv, is_reversal) FROM posted)
          FROM ${_classified}) c
    LEFT JOIN _logins l USING (source_system, user_id)
), fields AS (
    SELECT invoice_id,
           unnest(['team_member', 'original_team_member', 'country', 'is_csv', 'document_type',
                   'is_reversal']) AS field_name,
           o.extraction_date,
           unnest([o.team_member, o.original_team_member, o.country, o.is_csv::VARCHAR,
                   o.document_type, o.is_reversal::VARCHAR]) AS old_value,
           unnest([n.team_member, n.original_team_member, n.country, n.is_csv::VARCHAR,
                   n.document_type, n.is_reversal::VARCHAR]) AS new_value
    FROM invoices o JOIN renewed n USING (invoice_id)
)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
