WITH settings AS (
    SELECT window_minutes, unnest([3, 5, 10, 15, 20]) AS threshold
    FROM unnest([15, 60, 240]) AS lengths (window_minutes)
), counted AS (
    SELECT width, user_id, count(*) AS n,
        count(*) FILTER (transaction_id IN (SELECT transaction_id FROM fraud_labels)) AS fraud
    FROM (SELECT *, unnest([15, 60, 240]) AS width FROM priced_payments)
    GROUP BY width, user_id, time_bucket(to_minutes(width), event_time)
)
SELECT window_minutes, threshold,
    count(n) AS alert_count,
    count(DISTINCT user_id) AS alerted_users,
    count(*) FILTER (fraud > 0) AS alerts_with_fraud,
    coalesce(sum(fraud), 0)::BIGINT AS fraud_covered
FROM settings LEFT JOIN counted ON width = window_minutes AND n > threshold
GROUP BY ALL
