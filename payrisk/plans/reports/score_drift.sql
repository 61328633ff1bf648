WITH binned AS (
    SELECT (transaction_time AT TIME ZONE 'UTC')::DATE AS txn_date, fraud_score,
        least(greatest(floor(fraud_score * 10), 0), 9) AS bin
    FROM scored_transactions
), baseline AS (
    SELECT * FROM binned WHERE txn_date < DATE '2025-03-08'
), daily AS (
    SELECT txn_date, count(*) AS total_transactions, avg(fraud_score) AS avg_fraud_score
    FROM binned
    WHERE txn_date >= DATE '2025-03-08'
    GROUP BY ALL
), shares AS (
    SELECT *,
        (SELECT count(*) + 1 FROM binned b WHERE b.txn_date = d.txn_date AND b.bin = d.bin)
            / (total_transactions + 10) AS today,
        (SELECT count(*) + 1 FROM baseline b WHERE b.bin = d.bin)
            / (SELECT count(*) + 10 FROM baseline) AS base
    FROM (SELECT *, unnest(range(10)) AS bin FROM daily) d
)
SELECT txn_date, total_transactions, avg_fraud_score,
    sum((today - base) * ln(today / base)) AS stability_index
FROM shares
GROUP BY ALL
