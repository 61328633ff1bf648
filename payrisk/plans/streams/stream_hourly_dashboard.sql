SELECT time_bucket(INTERVAL 1 HOUR, transaction_time) AS hour_start, payment_rail, country_code,
    count(*) AS total_transactions,
    count(*) FILTER (risk_level IN ('HIGH', 'CRITICAL')) AS high_risk_count,
    count(*) FILTER (decision = 'DECLINE') AS declined_count,
    avg(fraud_score) AS avg_fraud_score,
    avg(processing_latency_ms) AS avg_latency_ms
FROM scored_transactions
GROUP BY ALL
