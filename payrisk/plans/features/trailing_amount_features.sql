SELECT transaction_id, user_id, txn_amount_avg_7d, txn_amount_max_30d, cross_border_ratio_30d
FROM payment_history
