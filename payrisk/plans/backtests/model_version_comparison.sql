-- The AUC by the Mann-Whitney rank sum, with ties sharing their mean rank.
WITH ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank
    FROM labelled_audit
    WINDOW upward AS (PARTITION BY model_version ORDER BY fraud_score)
)
SELECT model_version, count(*) AS total_transactions,
    count(*) FILTER (is_fraud) AS fraud_count,
    (sum(mean_rank) FILTER (is_fraud) - fraud_count * (fraud_count + 1) / 2)
        / nullif(fraud_count * (total_transactions - fraud_count), 0) AS roc_auc,
    avg(pow(fraud_score - is_fraud::INT, 2)) AS brier_score
FROM ranked
GROUP BY model_version
