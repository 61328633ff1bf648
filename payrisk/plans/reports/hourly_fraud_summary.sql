-- Each group's rows are gathered into lists, and the percentile is interpolated by hand.
WITH gathered AS (
    SELECT time_bucket(INTERVAL 1 HOUR, transaction_time) AS hour, payment_rail, country_code,
        list(fraud_score) AS scores,
        histogram(risk_level) AS levels,
        histogram(decision) AS decisions,
        list_sort(list(processing_latency_ms::DOUBLE), 'ASC', 'NULLS LAST') AS latencies,
        0.99 * (nullif(count(processing_latency_ms), 0) - 1) AS place
    FROM scored_transactions
    WHERE transaction_time > TIMESTAMPTZ '2025-04-03 00:00:00+00'
    GROUP BY ALL
)
SELECT hour, payment_rail, country_code,
    len(scores) AS total_transactions,
    (coalesce(levels['HIGH'], 0) + coalesce(levels['CRITICAL'], 0))::BIGINT AS high_risk_count,
    coalesce(decisions['DECLINE'], 0)::BIGINT AS declined_count,
    list_avg(scores) AS avg_fraud_score,
    list_avg(latencies) AS avg_latency_ms,
    latencies[floor(place)::BIGINT + 1] * (1 - place % 1)
        + latencies[ceil(place)::BIGINT + 1] * (place % 1) AS p99_latency_ms
FROM gathered
