SELECT user_id, * EXCLUDE (user_id)
FROM user_features_snapshot
WHERE snapshot_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY snapshot_time DESC, snapshot_id DESC) = 1
