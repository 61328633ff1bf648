WITH hourly AS (SELECT user_id, hour_start, count(*) AS n FROM priced_payments GROUP BY ALL)
SELECT transaction_id, p.user_id, event_time, txn_count_1h,
    own.n AS this_hour_count,
    coalesce(earlier.n, 0) AS previous_hour_count
FROM payment_history p
    JOIN hourly own ON own.user_id = p.user_id AND own.hour_start = p.hour_start
    LEFT JOIN hourly earlier
        ON earlier.user_id = p.user_id AND earlier.hour_start = p.hour_start - INTERVAL 1 HOUR
WHERE txn_count_1h > 10 AND this_hour_count <= 10 AND previous_hour_count <= 10
