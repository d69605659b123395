-- uses: _slices, _day_counts
-- Every count that a slice's overrides name, as it stands after each of them; step 0 is the start.
WITH RECURSIVE requests AS (
    SELECT extraction_date, work_type, override_id, credit_date, from_member, to_member, country,
           if(work_type = 'envoy' AND document_type = '', '1H', document_type) AS doc_type,
           if(from_member IN (SELECT team_member FROM team_members)
              AND to_member IN (SELECT team_member FROM team_members), greatest(credit_count, 0), 0) AS asked,
           row_number() OVER (PARTITION BY extraction_date, work_type
                              ORDER BY credit_date, from_member, to_member, override_id) AS step
    FROM credit_overrides JOIN _slices USING (week_start, work_type)
    WHERE deleted_at IS NULL
), accounts AS (
    SELECT DISTINCT extraction_date, work_type, team_member, measure, label
    FROM requests,
         LATERAL (VALUES (from_member), (to_member)) m(team_member),
         LATERAL (VALUES ('total', ''), ('country', country), ('document_type', doc_type)) c(measure, label)
    WHERE measure = 'total' OR label != ''
), periods AS (
    SELECT extraction_date, work_type, entry_date FROM _day_counts
    UNION SELECT extraction_date, work_type, NULL FROM _slices
), counts AS (
    SELECT extraction_date, work_type, team_member, measure, label, entry_date AS day, sum(doc_count) AS n
    FROM _day_counts
    GROUP BY extraction_date, work_type, team_member, measure, label, ROLLUP (entry_date)
), steps AS (
    SELECT a.*, entry_date, coalesce(n, 0)::BIGINT AS doc_count, 0::BIGINT AS step,
           NULL::VARCHAR AS override_id, 0::BIGINT AS moved_daily, 0::BIGINT AS moved_weekly
    FROM accounts a JOIN periods USING (extraction_date, work_type)
    LEFT JOIN counts c ON c.extraction_date = a.extraction_date AND c.work_type = a.work_type
        AND c.team_member = a.team_member AND c.measure = a.measure AND c.label = a.label
        AND c.day IS NOT DISTINCT FROM entry_date
    UNION ALL
    SELECT extraction_date, work_type, team_member, measure, label, entry_date,
           doc_count + ((team_member = to_member)::INT - (team_member = from_member)::INT) * is_named::INT
               * if(entry_date IS NULL, if(in_days > 0, least(wanted, in_days), wanted),
                    least(wanted, up_to) - least(wanted, up_to - available)),
           step, override_id, least(wanted, in_days), if(in_days > 0, least(wanted, in_days), wanted)
    FROM (
        SELECT *, sum(daily) OVER (PARTITION BY extraction_date, work_type) AS in_days,
               sum(daily) OVER (PARTITION BY extraction_date, work_type
                                ORDER BY entry_date < credit_date, abs(entry_date - credit_date)) AS up_to,
               least(asked, min(available) FILTER (entry_date IS NULL)
                            OVER (PARTITION BY extraction_date, work_type)) AS wanted
        FROM (
            SELECT r.*, team_member, measure, label, entry_date, doc_count,
                   label = CASE measure WHEN 'total' THEN '' WHEN 'country' THEN country ELSE doc_type END AS is_named,
                   min(doc_count) FILTER (is_named AND team_member = from_member)
                       OVER (PARTITION BY r.extraction_date, r.work_type, entry_date) AS available,
                   if(entry_date IS NOT NULL AND measure = 'total' AND team_member = from_member, available, 0) AS daily
            FROM steps s JOIN requests r
                ON r.extraction_date = s.extraction_date AND r.work_type = s.work_type AND r.step = s.step + 1
        )
    )
)
SELECT * FROM steps
