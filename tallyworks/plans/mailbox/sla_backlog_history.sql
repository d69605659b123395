-- uses: _mailbox_rows
WITH emails AS (
    SELECT credited AS owner_name, (min(received_at) OVER (PARTITION BY email_key))::DATE AS arrival,
           if(kind = 'open', DATE 'infinity', greatest(actioned_at::DATE, arrival)) AS closing
    FROM _mailbox_rows
    QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY actioned_at DESC NULLS FIRST, action_key) = 1
), days AS (
    SELECT unnest(generate_series(DATE '2025-04-01', DATE '2025-08-01', INTERVAL 1 DAY))::DATE AS report_date
)
SELECT owner_name, report_date, count(*) FILTER (arrival = report_date) AS arrived,
       count(*) FILTER (closing = report_date) AS closed,
       count(*) FILTER (arrival <= report_date AND closing > report_date) AS backlog,
       count(*) FILTER (arrival + 5 <= report_date AND closing > report_date) AS aged_backlog
FROM emails, days
GROUP BY ALL
