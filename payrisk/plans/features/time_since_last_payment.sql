SELECT transaction_id, user_id, payment_no, time_since_last_txn_sec FROM payment_history
