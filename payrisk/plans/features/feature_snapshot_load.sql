WITH aged AS (
    SELECT *, epoch_us(snapshot_time) - t AS age
    FROM (
        SELECT *, TIMESTAMPTZ '2025-04-08 00:00:00+00' + to_hours(24 * unnest(range(7)))
            AS snapshot_time
        FROM priced_payments
        WHERE length(user_id) <= 64
    )
    WHERE age >= 0 AND age < 2592000000000
), summed AS (
    SELECT user_id, snapshot_time,
        (count(*) FILTER (age < 3600000000))::INT AS txn_count_1h,
        (count(*) FILTER (age < 86400000000))::INT AS txn_count_24h,
        (count(*) FILTER (age < 604800000000))::INT AS txn_count_7d,
        sum(cents) FILTER (age < 604800000000) AS cents_7d,
        max(amount_usd) AS txn_amount_max_30d,
        (count(DISTINCT merchant_id) FILTER (age < 86400000000))::INT AS unique_merchants_24h,
        count(DISTINCT device_id)::INT AS unique_devices_30d,
        (20000 * sum(crosses::INT) + count(*)) // (2 * count(*)) AS basis_points
    FROM aged
    GROUP BY user_id, snapshot_time
)
SELECT user_id, snapshot_time, txn_count_1h, txn_count_24h, txn_count_7d,
    ((2 * cents_7d + sign(cents_7d) * txn_count_7d) // (2 * txn_count_7d) * 0.01)::DECIMAL(18, 2)
        AS txn_amount_avg_7d,
    txn_amount_max_30d, unique_merchants_24h, unique_devices_30d,
    (basis_points * 0.0001)::DECIMAL(5, 4) AS cross_border_ratio_30d
FROM summed ANTI JOIN user_features_snapshot USING (user_id, snapshot_time)
