WITH placed AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start FROM usable_messages
)
SELECT 'score' AS kind, user_id, hour_start, transaction_id, rules_triggered, fraud_score,
    NULL::BIGINT AS txn_count,
    CASE WHEN fraud_score >= 0.5 THEN 'HIGH' WHEN fraud_score >= 0.3 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_level
FROM placed
UNION ALL
SELECT 'alert', user_id, hour_start, NULL, NULL, NULL, count(*), 'MEDIUM'
FROM placed
WHERE received_at <= hour_start + INTERVAL 3605 SECOND
GROUP BY user_id, hour_start
HAVING count(*) > 10
