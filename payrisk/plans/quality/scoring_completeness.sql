WITH scored AS (
    SELECT transaction_id, count(*) AS records, count(DISTINCT scored_at) AS times,
        min(scored_at) AS first_scored
    FROM score_records
    WHERE rules_triggered IS DISTINCT FROM ['VELOCITY']
    GROUP BY ALL
)
SELECT (coalesce(event_time, first_scored) AT TIME ZONE 'UTC')::DATE AS txn_date,
    CASE
        WHEN event_time IS NULL THEN 'unknown_payment'
        WHEN records IS NULL THEN 'unscored'
        WHEN records = 1 THEN 'once'
        WHEN times = 1 THEN 'redelivered'
        ELSE 'rescored'
    END AS status,
    count(*) AS transaction_count,
    coalesce(sum(records), 0)::BIGINT AS record_count
FROM priced_payments FULL JOIN scored USING (transaction_id)
GROUP BY ALL
