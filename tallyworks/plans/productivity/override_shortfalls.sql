-- uses: transfer_credit
SELECT override_id, extraction_date, created_by, credit_count, coalesce(moved_weekly, 0) AS moved,
       CASE WHEN extraction_date IS NULL THEN 'no_slice'
            WHEN from_member IN (SELECT team_member FROM team_members)
             AND to_member IN (SELECT team_member FROM team_members) THEN 'too_little_credit'
            ELSE 'off_roster' END AS cause
FROM credit_overrides LEFT JOIN transfer_credit USING (override_id)
WHERE deleted_at IS NULL AND moved < credit_count
