-- The audit trail, with whether each payment was reported.
SELECT *, transaction_id IN (SELECT transaction_id FROM fraud_labels) AS is_fraud
FROM scored_transactions
