-- uses: _slices
WITH reassigned AS (
    SELECT i.* REPLACE (r.team_member AS team_member), i.team_member AS holder_before
    FROM invoices i JOIN ${reassign_invoices} r USING (invoice_id)
), moves AS (
    WITH invoices AS (SELECT * FROM reassigned)
    SELECT * FROM ${transfer_credit} JOIN credit_overrides USING (override_id)
), held AS (
    SELECT *, ['manual', 'csv', 'envoy'][is_csv + 1] AS work_type,
           team_member IS DISTINCT FROM holder_before AS changed
    FROM reassigned WHERE is_csv >= 0
), postings AS (
    SELECT extraction_date, work_type, holder_before AS team_member, 1 AS had, changed::INT AS lost FROM held
    UNION ALL BY NAME
    SELECT extraction_date, work_type, team_member, changed::INT AS gained FROM held
    UNION ALL BY NAME
    SELECT extraction_date, work_type, to_member AS team_member, moved_weekly AS received FROM moves
    UNION ALL BY NAME
    SELECT extraction_date, work_type, from_member AS team_member, moved_weekly AS given FROM moves
)
SELECT extraction_date, work_type, team_member, coalesce(sum(had), 0)::BIGINT AS held_before,
       coalesce(sum(gained), 0)::BIGINT AS reassigned_in, coalesce(sum(lost), 0)::BIGINT AS reassigned_out,
       coalesce(sum(received), 0)::BIGINT AS credit_in, coalesce(sum(given), 0)::BIGINT AS credit_out,
       held_before + reassigned_in - reassigned_out + credit_in - credit_out AS total
FROM _slices CROSS JOIN team_members LEFT JOIN postings USING (extraction_date, work_type, team_member)
GROUP BY extraction_date, work_type, team_member
