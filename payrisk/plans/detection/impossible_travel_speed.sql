WITH legs AS (
    SELECT transaction_id, user_id,
        lag(transaction_id) OVER trip AS previous_transaction_id,
        pow(sin(radians(latitude - lag(latitude) OVER trip) / 2), 2)
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER trip))
            * pow(sin(radians(longitude - lag(longitude) OVER trip) / 2), 2) AS haversine,
        (t - lag(t) OVER trip) / 1e6 AS gap_seconds
    FROM priced_payments
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    WINDOW trip AS (PARTITION BY user_id ORDER BY t, transaction_id)
)
SELECT transaction_id, user_id, previous_transaction_id,
    2 * 6371 * asin(sqrt(least(haversine, 1))) AS distance_km,
    gap_seconds
FROM legs
WHERE distance_km > 100 AND distance_km > 900 * gap_seconds / 3600
