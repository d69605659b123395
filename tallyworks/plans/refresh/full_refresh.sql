WITH invoices AS (
    WITH invoices AS (
        SELECT row_id AS invoice_id, NULL::VARCHAR AS original_team_member, * FROM ${load_extractions}
    )
    SELECT i.* REPLACE (r.team_member AS team_member)
    FROM invoices i JOIN ${reassign_invoices} r USING (invoice_id)
), absences AS (
    WITH absences AS ${purge_legacy_absences} SELECT * FROM ${_changed_absences}
), credit_overrides AS ${_changed_overrides}
SELECT extraction_date, work_type, team_member, week_start, weekly_total AS total,
       sum(if(measure = 'reversal', doc_count, 0))::BIGINT AS reversal_count,
       sum(if(measure = 'credit_note', doc_count, 0))::BIGINT AS credit_note_count, working_days
FROM ${publish_marts} JOIN ${member_week_cube} USING (extraction_date, work_type, team_member)
GROUP BY ALL
