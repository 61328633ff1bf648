WITH placed AS (
    SELECT *,
        time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
        received_at > hour_start + INTERVAL 3605 SECOND AS is_late
    FROM usable_messages
)
SELECT 'late' AS kind, user_id, hour_start, message_id, NULL::BIGINT AS txn_count
FROM placed
WHERE is_late
UNION ALL
SELECT 'alert', user_id, hour_start, NULL, count(*)
FROM placed
WHERE NOT is_late
GROUP BY user_id, hour_start
HAVING count(*) > 10
