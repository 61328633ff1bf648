SELECT user_id, transaction_id, event_time, txn_count_1h, txn_amount_avg_7d, unique_merchants_24h,
    time_since_last_txn_sec, device_age_days, cross_border_ratio_30d
FROM payment_history
QUALIFY payment_no = max(payment_no) OVER (PARTITION BY user_id)
