SELECT country_code, recipient_country,
    count(*) AS payment_count,
    count(*) FILTER (transaction_type = 'REMITTANCE') AS remittance_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    count(DISTINCT user_id) AS senders,
    count(DISTINCT user_id) FILTER (sender_days > 1) AS repeat_senders,
    sum(amount_usd) AS total_usd,
    median(cents::DOUBLE) / 100 AS median_usd
FROM (
    SELECT *, transaction_id IN (SELECT transaction_id FROM fraud_labels) AS is_fraud,
        count(DISTINCT event_date) OVER (PARTITION BY country_code, recipient_country, user_id)
            AS sender_days
    FROM priced_payments
    WHERE crosses
)
GROUP BY ALL
