SELECT transaction_id, fraud_score,
    ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][band] AS new_risk_level,
    ['APPROVE', 'CHALLENGE', 'REVIEW', 'DECLINE'][band] AS new_decision,
    new_risk_level <> risk_level AS level_changed,
    new_decision <> decision AS decision_changed
FROM (
    SELECT *,
        1 + (fraud_score >= 0.3)::INT + (fraud_score >= 0.5)::INT + (fraud_score >= 0.8)::INT AS band
    FROM scored_transactions
)
