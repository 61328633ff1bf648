WITH paced AS (
    SELECT *,
        epoch_us(transaction_time)
            - lag(epoch_us(transaction_time)) OVER (PARTITION BY user_id ORDER BY transaction_time)
            AS pause
    FROM scored_transactions
    WHERE risk_level IN ('HIGH', 'CRITICAL')
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 3600000000) OVER (PARTITION BY user_id ORDER BY transaction_time)
            AS case_no
    FROM paced
)
SELECT user_id, min(transaction_time) AS case_start, max(transaction_time) AS case_end,
    count(*) AS payment_count,
    max(fraud_score) AS max_fraud_score,
    list_sort(list_distinct(flatten(list(coalesce(rules_triggered, []))))) AS rules
FROM numbered
GROUP BY user_id, case_no
