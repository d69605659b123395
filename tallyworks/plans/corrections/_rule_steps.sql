-- uses: validate_reassignments
-- Every invoice before the rules, and after each rule of its week and company.
WITH RECURSIVE rules AS (
    SELECT *, row_number() OVER (PARTITION BY week_start, company_code ORDER BY row_no) AS step
    FROM validate_reassignments WHERE errors = ''
), steps AS (
    SELECT invoice_id, team_member, original_team_member, NULL::BIGINT AS last_rule, 0::BIGINT AS step,
           false AS was_taken, false AS was_moved
    FROM invoices
    UNION ALL
    SELECT invoice_id, if(is_taken, to_member, team_member),
           if(is_taken, coalesce(original_team_member, team_member), original_team_member),
           if(is_taken, row_no, last_rule), step + 1,
           is_taken, is_taken AND team_member IS DISTINCT FROM to_member
    FROM (
        SELECT s.*, row_no, to_member,
               (upper(day_list) = 'FULL WEEK' OR contains(day_list, strftime(entry_date, '%a')))
                   AND (rule_scope = 'ALL' OR i.supplier_number = r.supplier_number)
                   AND (from_member IS NULL OR s.team_member = from_member) AS is_match,
               is_match AND (invoice_cap IS NULL OR invoice_cap >= count(*) FILTER (is_match)
                   OVER (PARTITION BY row_no ORDER BY entry_date, s.invoice_id)) AS is_taken
        FROM steps s
        JOIN invoices i ON i.invoice_id = s.invoice_id AND i.is_csv = 2
        JOIN rules r ON r.week_start = i.week_start AND r.company_code = i.company_code AND r.step = s.step + 1
    )
)
SELECT *, step = max(step) OVER (PARTITION BY invoice_id) AS is_final FROM steps
