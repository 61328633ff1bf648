SELECT user_id, hour_start AS window_start, hour_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS txn_count,
    last(transaction_id ORDER BY t, transaction_id) AS last_transaction_id
FROM priced_payments
GROUP BY ALL
HAVING txn_count > 10
