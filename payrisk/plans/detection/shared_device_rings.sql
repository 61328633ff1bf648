WITH RECURSIVE uses AS (
    SELECT device_id, user_id
    FROM payments
    WHERE device_type IN ('MOBILE_APP', 'WEB') AND device_id <> ''
    GROUP BY device_id, user_id
    QUALIFY count(*) OVER (PARTITION BY device_id) > 1
), reachable (user_id, other) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT r.user_id, b.user_id
    FROM reachable r JOIN uses a ON a.user_id = r.other JOIN uses b USING (device_id)
), members AS (
    SELECT user_id, min(other) AS ring_id FROM reachable GROUP BY ALL
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_size, count(DISTINCT device_id) AS shared_devices
    FROM members JOIN uses USING (user_id)
    GROUP BY ALL
)
SELECT user_id, ring_id, ring_size, shared_devices FROM members JOIN rings USING (ring_id)
