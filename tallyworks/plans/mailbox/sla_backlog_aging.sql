-- uses: _mailbox_rows
SELECT credited AS owner_name, age_days, age_days >= 5 AS is_aged, count(*) AS open_count
FROM _mailbox_rows
WHERE kind = 'open'
GROUP BY credited, age_days
