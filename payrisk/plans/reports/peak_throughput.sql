WITH loaded AS (
    SELECT *, date_trunc('minute', sent_at) AS minute_start,
        count(*) OVER (PARTITION BY date_trunc('second', sent_at)) AS in_second,
        count(*) OVER (PARTITION BY date_trunc('minute', sent_at)) AS in_minute
    FROM payments
)
SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS sent_date,
    count(*) AS deliveries,
    count(DISTINCT transaction_id) AS distinct_payments,
    max(in_second) AS peak_per_second,
    max(in_minute) AS peak_per_minute,
    first(minute_start ORDER BY in_minute DESC, minute_start) AS peak_minute,
    count(*) / 86400 AS mean_per_second
FROM loaded
GROUP BY ALL
