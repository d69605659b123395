-- uses: apply_credit_changes
-- The overrides after the credit files, in the shape of the stored table.
SELECT *, if(is_deleted, TIMESTAMP 'epoch', NULL) AS deleted_at FROM apply_credit_changes
