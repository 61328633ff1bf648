WITH kept AS (
    SELECT transaction_id, user_id, event_time, epoch_us(event_time) AS t, cents, merchant_id,
        device_id, crosses, message_id
    FROM usable_messages
    WHERE transaction_id NOT IN (SELECT transaction_id FROM payments)
    QUALIFY message_id = min(message_id) OVER (PARTITION BY transaction_id)
), known AS (
    SELECT * FROM kept
    UNION ALL
    SELECT transaction_id, user_id, event_time, t, cents, merchant_id, device_id, crosses, NULL
    FROM priced_payments
), sights AS (
    SELECT own.transaction_id, own.user_id, own.event_time, own.t - seen.t AS age,
        seen.cents, seen.merchant_id, seen.crosses,
        seen.transaction_id <> own.transaction_id AS is_other,
        seen.device_id = own.device_id AS is_same_device
    FROM kept AS own
    JOIN known AS seen
        ON seen.user_id = own.user_id
        AND seen.t <= own.t
        AND coalesce(seen.message_id <= own.message_id, true)
)
SELECT transaction_id, user_id, event_time,
    (count(*) FILTER (age < 3600000000))::INT AS txn_count_1h,
    avg(cents) FILTER (age < 7 * 86400000000) / 100 AS txn_amount_avg_7d,
    (count(DISTINCT merchant_id) FILTER (age < 86400000000))::INT AS unique_merchants_24h,
    min(age) FILTER (is_other) // 1000000 AS time_since_last_txn_sec,
    (max(age) FILTER (is_same_device) // 86400000000)::INT AS device_age_days,
    avg(crosses::INT) FILTER (age < 30 * 86400000000) AS cross_border_ratio_30d
FROM sights
GROUP BY transaction_id, user_id, event_time
