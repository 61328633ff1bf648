SELECT trigger_id, transaction_id, rule_name, rule_version, triggered_at,
    user_id, fraud_score, risk_level, decision, transaction_time
FROM rule_triggers JOIN scored_transactions USING (transaction_id)
