WITH errors AS (
    SELECT model_version,
        abs(features.txn_count_1h::BIGINT - h.txn_count_1h) AS txn_count_1h,
        abs(features.unique_merchants_24h::BIGINT - h.unique_merchants_24h) AS unique_merchants_24h,
        abs(features.time_since_last_txn_sec - coalesce(h.time_since_last_txn_sec, -1))
            AS time_since_last_txn_sec
    FROM score_records JOIN payment_history h USING (transaction_id)
    WHERE rules_triggered IS DISTINCT FROM ['VELOCITY']
)
SELECT model_version, feature,
    count(*) AS compared,
    count(*) FILTER (gap > 0) AS mismatches,
    avg(gap) AS mean_abs_error,
    max(gap) AS max_abs_error
FROM errors UNPIVOT (gap FOR feature IN (COLUMNS(* EXCLUDE (model_version))))
GROUP BY ALL
