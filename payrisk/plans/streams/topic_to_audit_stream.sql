SELECT transaction_id, user_id, event_time AS transaction_time, fraud_score,
    len(rules_triggered) AS trigger_rows
FROM usable_messages
QUALIFY message_id = min(message_id) OVER (PARTITION BY transaction_id)
    AND length(transaction_id) <= 64 AND length(user_id) <= 64
    AND length(currency) <= 3 AND length(payment_rail) <= 32 AND length(country_code) <= 2
