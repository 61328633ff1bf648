SELECT transaction_id, user_id, device_id,
    row_number() OVER uses = 1 AS first_use,
    first_value(event_time) OVER uses AS first_seen,
    ((t - epoch_us(first_seen)) // 86400000000)::INT AS device_age_days,
    first_use <> is_first_device_txn AS flag_disagrees
FROM priced_payments
WHERE device_id IS NOT NULL
WINDOW uses AS (PARTITION BY user_id, device_id ORDER BY t, transaction_id)
