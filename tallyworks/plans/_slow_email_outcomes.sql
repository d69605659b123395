-- The emails that predict_slow_emails scores, with what really became of them.
SELECT email_key, actioned_at::DATE - received_at::DATE >= 5 AS is_slow
FROM email_actions
QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY actioned_at, action_key) = 1
    AND received_at >= DATE '2025-07-01'
