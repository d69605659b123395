-- uses: _mailbox_rows
SELECT supplier_key, credited AS owner_name, count(*) FILTER (kind = 'open') AS open_count,
       count(DISTINCT email_key) FILTER (received_at::DATE BETWEEN '2025-07-28' AND '2025-08-01') AS received,
       count(DISTINCT email_key) FILTER (actioned_at::DATE BETWEEN '2025-07-28' AND '2025-08-01') AS actioned
FROM _mailbox_rows
GROUP BY supplier_key, credited
