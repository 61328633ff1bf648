SELECT transaction_id, user_id, amount, currency, payment_rail, country_code,
    event_time AS transaction_time, base_score::DECIMAL(5, 4) AS fraud_score,
    base_rules AS rules_triggered, 'v1.0.0' AS model_version,
    TIMESTAMPTZ '2025-04-17 00:00:00+00' AS scored_at, len(base_rules) AS trigger_rows
FROM fired_rules
WHERE transaction_id NOT IN (SELECT transaction_id FROM scored_transactions)
    AND length(transaction_id) <= 64 AND length(user_id) <= 64
    AND length(currency) <= 3 AND length(payment_rail) <= 32 AND length(country_code) <= 2
