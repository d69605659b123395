-- uses: _rule_steps
SELECT invoice_id, team_member, original_team_member, last_rule FROM _rule_steps WHERE is_final
