-- uses: _mailbox_rows
SELECT email_key, action_key, credited AS owner_name, (hundredth_days * 0.01)::DECIMAL(18, 2) AS resolution_days
FROM _mailbox_rows
WHERE actioned_at::DATE BETWEEN DATE '2025-07-28' AND DATE '2025-08-01'
QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY actioned_at DESC, action_key) = 1
