SELECT transaction_id, user_id, base_score::DOUBLE AS fraud_score, risk_level, decision,
    base_rules AS rules_triggered, txn_count_1h, txn_amount_avg_7d, unique_merchants_24h,
    coalesce(time_since_last_txn_sec, -1) AS time_since_last_txn_sec,
    coalesce(device_age_days, 0) AS device_age_days,
    cross_border_ratio_30d
FROM fired_rules
UNION ALL
SELECT last(transaction_id ORDER BY t, transaction_id), user_id, 0.4, 'MEDIUM', 'CHALLENGE',
    ['VELOCITY'], count(*)::INT, 0, 0, -1, 0, 0
FROM priced_payments
GROUP BY user_id, hour_start
HAVING count(*) > 10
