-- uses: normalize_credit_overrides
WITH latest AS (
    SELECT * FROM (
        SELECT *, op = 'delete' AS is_deleted FROM normalize_credit_overrides
        UNION ALL BY NAME
        SELECT *, deleted_at IS NOT NULL AS is_deleted FROM credit_overrides
    )
    QUALIFY row_number() OVER (PARTITION BY override_id
                               ORDER BY file_name DESC NULLS LAST, file_id DESC, op, entry_no DESC) = 1
)
SELECT override_id, is_deleted, week_start, credit_date, from_member, to_member, credit_count,
       work_type, country, company_code, document_type, reference, reason
FROM latest WHERE NOT is_deleted
UNION ALL BY NAME
SELECT override_id, is_deleted FROM latest WHERE is_deleted
