-- uses: _current_records
SELECT row_id, list_name, texts['folder_path'] AS folder_path, texts['owner_name'] AS owner_name,
       times['snapshot_date']::DATE AS snapshot_date, times['week_start']::DATE AS week_start,
       times['week_end']::DATE AS week_end, numbers['open_count'] AS open_count,
       numbers['unread_count'] AS unread_count, numbers['net_change'] AS net_change,
       numbers['folder_count'] AS folder_count, numbers['start_count'] AS start_count,
       numbers['start_unread_count'] AS start_unread_count, numbers['net_unread_change'] AS net_unread_change,
       times['oldest_received_at'] AS oldest_received_at, times['last_seen_at'] AS last_seen_at,
       times['last_snapshot_at'] AS last_snapshot_at, texts['weekly_status'] AS weekly_status,
       times['source_updated_at'] AS source_updated_at
FROM _current_records
WHERE list_name NOT IN ('SLA_Email_Tracker', 'SLA_Action_Log')
QUALIFY row_id = max(row_id) OVER (
    PARTITION BY list_name, coalesce(folder_path, owner_name), snapshot_date, week_start)
