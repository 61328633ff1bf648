SELECT transaction_id, user_id, payment_no, time_since_last_txn_sec, txn_count_1h, device_age_days
FROM payment_history
