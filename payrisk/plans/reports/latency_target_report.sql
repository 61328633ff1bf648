SELECT (transaction_time AT TIME ZONE 'UTC')::DATE AS txn_date, model_version,
    count(*) AS total_transactions,
    count(processing_latency_ms) AS measured,
    quantile_cont(processing_latency_ms, 0.5) AS p50_ms,
    quantile_cont(processing_latency_ms, 0.95) AS p95_ms,
    quantile_cont(processing_latency_ms, 0.99) AS p99_ms,
    round(p99_ms, 2) < 200 AS meets_target
FROM scored_transactions
GROUP BY txn_date, model_version
