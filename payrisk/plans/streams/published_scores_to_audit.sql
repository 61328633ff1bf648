SELECT transaction_id, user_id, amount, currency, payment_rail, country_code,
    event_time AS transaction_time, fraud_score, rules_triggered,
    time_bucket(INTERVAL 1 MILLISECOND, received_at) AS scored_at,
    count(*) OVER (PARTITION BY transaction_id) AS published_count
FROM usable_messages
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at, message_id) = 1
    AND length(transaction_id) <= 64 AND length(user_id) <= 64
    AND length(currency) <= 3 AND length(payment_rail) <= 32 AND length(country_code) <= 2
