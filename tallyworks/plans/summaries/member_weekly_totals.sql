-- uses: weekly_summary
SELECT * EXCLUDE (total_amount, countries_served) FROM weekly_summary
