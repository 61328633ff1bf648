SELECT transaction_id, user_id, txn_count_1h, txn_count_24h, txn_count_7d FROM payment_history
