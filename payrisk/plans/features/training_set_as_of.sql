WITH snapshots AS (
    SELECT * EXCLUDE (snapshot_id)
    FROM user_features_snapshot
    WHERE snapshot_time IS NOT NULL
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY user_id, snapshot_time)
)
SELECT p.transaction_id, p.user_id, p.event_time, s.* EXCLUDE (user_id),
    p.transaction_id IN (SELECT transaction_id FROM fraud_labels) AS is_fraud
FROM priced_payments p
    ASOF LEFT JOIN snapshots s ON p.user_id = s.user_id AND p.event_time > s.snapshot_time
