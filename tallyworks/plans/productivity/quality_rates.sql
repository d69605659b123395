-- uses: _member_totals
SELECT extraction_date, team_member, total, reversal_count, credit_note_count,
       reversal_count / nullif(total, 0) AS reversal_rate,
       credit_note_count / nullif(total, 0) AS credit_note_rate,
       CASE WHEN total = 0 THEN NULL WHEN 50 * reversal_count < total THEN 'good'
            WHEN 20 * reversal_count < total THEN 'warn' ELSE 'bad' END AS grade
FROM _member_totals
