SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY transaction_time DESC, transaction_id))::INT
        AS recency_rank,
    transaction_id, transaction_time, fraud_score, decision
FROM scored_transactions
QUALIFY recency_rank <= 5
