SELECT trigger_id, transaction_id, rule_name, triggered_at
FROM rule_triggers ANTI JOIN scored_transactions USING (transaction_id)
