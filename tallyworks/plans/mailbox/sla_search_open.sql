-- uses: _mailbox_rows
SELECT email_key, row_number() OVER (ORDER BY received_at, email_key) AS sort_no,
       count(*) OVER () AS hit_count, received_at, age_days, sender_email, sender_name, subject,
       owner_name, folder_path, sla_status, supplier_key
FROM _mailbox_rows
WHERE kind = 'open'
  AND concat_ws('|', sender_email, sender_name, subject, owner_name, folder_path) ILIKE '%reminder%'
QUALIFY sort_no <= 25
