SELECT transaction_id,
    1 / (1 + exp(-(
        -4
        + 1.2 * ln(1 + greatest(txn_count_1h::DOUBLE, 0))
        + 0.2 * ln(1 + greatest(txn_amount_avg_7d::DOUBLE, 0))
        + 0.1 * ln(1 + greatest(unique_merchants_24h::DOUBLE, 0))
        - 0.1 * ln(1 + greatest(time_since_last_txn_sec::DOUBLE, 0))
        - 0.3 * ln(1 + greatest(device_age_days::DOUBLE, 0))
        + 0.8 * greatest(cross_border_ratio_30d::DOUBLE, 0)
    ))) AS fraud_probability,
    'given-1' AS model_version
FROM scored_transactions
