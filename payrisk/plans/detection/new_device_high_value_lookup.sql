WITH first_uses AS (
    SELECT *
    FROM priced_payments
    WHERE device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, device_id ORDER BY t, transaction_id) = 1
)
SELECT transaction_id, user_id, device_id, event_time, amount_usd,
    is_first_device_txn AS sender_flagged,
    rank() OVER (PARTITION BY user_id ORDER BY t) - 1 AS earlier_devices
FROM first_uses
QUALIFY cents > 20000
