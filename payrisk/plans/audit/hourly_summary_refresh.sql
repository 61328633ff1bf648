SELECT time_bucket(INTERVAL 1 HOUR, transaction_time) AS hour_start, payment_rail, country_code,
    count(*) AS total_transactions,
    count(*) FILTER (risk_level IN ('HIGH', 'CRITICAL')) AS high_risk_count,
    count(*) FILTER (decision = 'DECLINE') AS declined_count,
    avg(fraud_score) AS avg_fraud_score,
    quantile_cont(processing_latency_ms, 0.99) AS p99_latency_ms,
    coalesce(max(scored_at) >= TIMESTAMPTZ '2025-04-05 06:30:00+00', false) AS refreshed
FROM scored_transactions
GROUP BY ALL
