-- uses: apply_credit_changes
SELECT * FROM apply_credit_changes
