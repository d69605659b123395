-- uses: validate_reassignments
SELECT row_no, count(invoice_id) AS matched_rows, least(matched_rows, invoice_cap) AS would_update
FROM validate_reassignments r
LEFT JOIN invoices i
    ON i.is_csv = 2 AND i.week_start = r.week_start AND i.company_code = r.company_code
    AND (upper(day_list) = 'FULL WEEK' OR contains(day_list, strftime(entry_date, '%a')))
    AND (rule_scope = 'ALL' OR i.supplier_number = r.supplier_number)
    AND (from_member IS NULL OR team_member = from_member)
WHERE errors = ''
GROUP BY row_no, invoice_cap
