WITH judged AS (
    SELECT record_id, transaction_id AS id,
        CASE WHEN length(transaction_id) > 64 THEN 'too_long' END AS transaction_id,
        CASE WHEN length(user_id) > 64 THEN 'too_long' END AS user_id,
        CASE WHEN length(model_version) > 32 THEN 'too_long' END AS model_version,
        CASE
            WHEN try_cast(fraud_score::TEXT AS DECIMAL(5, 4)) IS NULL THEN 'overflow'
            WHEN try_cast(fraud_score::TEXT AS DECIMAL(5, 4)) NOT BETWEEN 0 AND 1 THEN 'not_allowed'
        END AS fraud_score,
        CASE
            WHEN risk_level IS NULL THEN 'missing'
            WHEN length(risk_level) > 16 THEN 'too_long'
            WHEN risk_level NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL') THEN 'not_allowed'
        END AS risk_level,
        CASE
            WHEN decision IS NULL THEN 'missing'
            WHEN length(decision) > 16 THEN 'too_long'
            WHEN decision NOT IN ('APPROVE', 'REVIEW', 'DECLINE', 'CHALLENGE') THEN 'not_allowed'
        END AS decision,
        CASE
            WHEN try_cast(coalesce(features.txn_amount_avg_7d, 0)::TEXT AS DECIMAL(18, 2)) IS NULL
            THEN 'overflow'
        END AS txn_amount_avg_7d,
        CASE
            WHEN try_cast(coalesce(features.cross_border_ratio_30d, 0)::TEXT AS DECIMAL(5, 4)) IS NULL
            THEN 'overflow'
        END AS cross_border_ratio_30d,
        CASE
            WHEN processing_latency_ms NOT BETWEEN -2147483648 AND 2147483647 THEN 'overflow'
        END AS processing_latency_ms
    FROM score_records
)
SELECT record_id, id AS transaction_id, field_name, problem
FROM judged UNPIVOT (problem FOR field_name IN (COLUMNS(* EXCLUDE (record_id, id))))
