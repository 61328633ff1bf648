WITH firsts AS (
    SELECT *
    FROM score_records
    WHERE rules_triggered IS DISTINCT FROM ['VELOCITY']
    QUALIFY record_id = min(record_id) OVER (PARTITION BY transaction_id)
), completed AS (
    SELECT transaction_id, r.user_id, amount, currency, payment_rail, country_code,
        try_cast(r.fraud_score::TEXT AS DECIMAL(5, 4)) AS score,
        risk_level, decision, rules_triggered, features.txn_count_1h,
        try_cast(features.txn_amount_avg_7d::TEXT AS DECIMAL(18, 2)) AS mean_amount,
        features.unique_merchants_24h, features.time_since_last_txn_sec, features.device_age_days,
        try_cast(features.cross_border_ratio_30d::TEXT AS DECIMAL(5, 4)) AS ratio,
        model_version, try_cast(processing_latency_ms AS INT) AS latency, event_time, scored_at
    FROM firsts r JOIN priced_payments USING (transaction_id)
    WHERE score BETWEEN 0 AND 1
        AND (mean_amount IS NULL) = (features.txn_amount_avg_7d IS NULL)
        AND (ratio IS NULL) = (features.cross_border_ratio_30d IS NULL)
        AND (latency IS NULL) = (processing_latency_ms IS NULL)
        AND risk_level IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
        AND decision IN ('APPROVE', 'REVIEW', 'DECLINE', 'CHALLENGE')
        AND length(transaction_id) <= 64 AND length(r.user_id) <= 64
        AND length(currency) <= 3 AND length(payment_rail) <= 32 AND length(country_code) <= 2
        AND coalesce(length(model_version), 0) <= 32
)
SELECT * EXCLUDE (audit_id) FROM scored_transactions
UNION ALL
SELECT * FROM completed ANTI JOIN scored_transactions USING (transaction_id)
