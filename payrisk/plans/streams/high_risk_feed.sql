SELECT record_id, transaction_id, fraud_score, rules_triggered
FROM score_records
WHERE risk_level IN ('HIGH', 'CRITICAL')
