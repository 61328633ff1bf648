WITH flat AS (
    SELECT transaction_id, user_id, fraud_score, risk_level, decision, rules_triggered, features.*,
        processing_latency_ms, model_version, date_trunc('millisecond', scored_at) AS scored_at
    FROM score_records
)
SELECT unnest(['avro', 'json', 'parquet']) AS file_format, *
FROM flat
WHERE COLUMNS(*) IS NOT NULL
    AND list_count(rules_triggered) = len(rules_triggered)
    AND isfinite(fraud_score) AND isfinite(txn_amount_avg_7d) AND isfinite(cross_border_ratio_30d)
    AND risk_level IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
    AND decision IN ('APPROVE', 'REVIEW', 'DECLINE', 'CHALLENGE')
