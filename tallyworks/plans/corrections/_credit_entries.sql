-- uses: _change_entries
SELECT file_id, op, entry_no, file_name, v['override_id'] AS override_id,
       if(v['week_start'] = '', date_trunc('week', day + 3)::DATE - 3,
          try_cast(regexp_extract(v['week_start'], '^\d{4}-\d\d-\d\d$') AS DATE)) AS week_start,
       day AS credit_date, v['from_member'] AS from_member, v['to_member'] AS to_member,
       if(json_type(entry -> 'count') = 'DOUBLE', try_cast(trunc(try_cast(v['count'] AS DOUBLE)) AS BIGINT),
          try_cast(regexp_extract(v['count'], '^\d+$') AS BIGINT)) AS credit_count,
       lower(v['work_type']) AS work_type, coalesce(c.country, v['country']) AS country,
       upper(v['company_code']) AS company_code, upper(v['document_type']) AS document_type,
       v['reference'] AS reference, v['reason'] AS reason,
       coalesce(day IS NOT NULL AND week_start IS NOT NULL AND credit_count > 0
           AND from_member != to_member AND work_type IN ('manual', 'csv', 'envoy')
           AND from_member IN (SELECT team_member FROM team_members)
           AND to_member IN (SELECT team_member FROM team_members)
           AND (v['company_code'] = '' OR c.country = coalesce(nullif(v['country'], ''), c.country)),
           false) AS is_sound
FROM (SELECT *, try_cast(regexp_extract(v['date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS day FROM _change_entries)
LEFT JOIN companies c ON c.company_code = nullif(upper(v['company_code']), '')
WHERE kind = 'credit' AND op = 'add'
UNION ALL BY NAME
SELECT file_id, op, entry_no, file_name, v['override_id'] AS override_id, override_id != '' AS is_sound
FROM _change_entries
WHERE kind = 'credit' AND op = 'delete'
