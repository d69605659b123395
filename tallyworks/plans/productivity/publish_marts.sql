-- uses: transferred_cubes, week_index, member_working_days
SELECT extraction_date, work_type, team_member, i.week_start, tier,
       sum(if(measure = 'total' AND entry_date IS NULL, doc_count, 0))::BIGINT AS weekly_total,
       sum(if(measure = 'total' AND entry_date IS NOT NULL, doc_count, 0))::BIGINT AS daily_total,
       d.working_days
FROM week_index i
JOIN member_working_days d USING (extraction_date)
LEFT JOIN transferred_cubes USING (extraction_date, work_type, team_member)
GROUP BY ALL
