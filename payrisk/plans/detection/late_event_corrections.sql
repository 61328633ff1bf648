SELECT user_id, hour_start AS window_start,
    count(*) FILTER (sent_at <= hour_start + INTERVAL 3605 SECOND) AS on_time_count,
    count(*) AS full_count,
    if(on_time_count > 10, 'undercounted', 'missed') AS correction
FROM priced_payments
GROUP BY user_id, hour_start
HAVING full_count > 10 AND full_count > on_time_count
