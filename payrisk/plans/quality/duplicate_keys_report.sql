SELECT source_table, key_id, rule_name, snapshot_time, count(*) AS copies
FROM (
    SELECT 'payments' AS source_table, transaction_id AS key_id FROM payments
    UNION ALL BY NAME
    SELECT 'score_records' AS source_table, transaction_id AS key_id
    FROM score_records WHERE rules_triggered IS DISTINCT FROM ['VELOCITY']
    UNION ALL BY NAME
    SELECT 'rule_triggers' AS source_table, transaction_id AS key_id, rule_name FROM rule_triggers
    UNION ALL BY NAME
    SELECT 'user_features_snapshot' AS source_table, user_id AS key_id, snapshot_time
    FROM user_features_snapshot WHERE snapshot_time IS NOT NULL
)
GROUP BY ALL
HAVING copies > 1
