WITH marked AS (
    SELECT t, epoch_us(hour_start) + 3600000000 AS hour_end,
        max(t) OVER (
            ORDER BY epoch_us(sent_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS high_mark
    FROM priced_payments
)
SELECT delay_seconds,
    (SELECT count(*) FROM marked) AS payment_count,
    (SELECT count(*) FROM marked WHERE high_mark - t > delay) AS late_count,
    (SELECT count(*) FROM marked WHERE high_mark - hour_end >= delay) AS dropped_count
FROM (
    SELECT delay_seconds, delay_seconds::BIGINT * 1000000 AS delay
    FROM unnest([5, 60, 600, 3600, 86400]) AS delays (delay_seconds)
)
