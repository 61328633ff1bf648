-- The distinct payments, with the time in microseconds and the dollar amount in whole cents.
SELECT *,
    epoch_us(event_time) AS t,
    time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
    (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
    CASE currency
        WHEN 'THB' THEN 3500 WHEN 'IDR' THEN 1500000 WHEN 'PHP' THEN 5600 WHEN 'SGD' THEN 135
        WHEN 'KHR' THEN 410000 WHEN 'MYR' THEN 450 WHEN 'VND' THEN 2400000 ELSE 100
    END AS cents_per_usd,
    ((amount::DECIMAL(38, 2) * 20000)::HUGEINT + sign(amount) * cents_per_usd)
        // (2 * cents_per_usd) AS cents,
    (cents * 0.01)::DECIMAL(18, 2) AS amount_usd,
    recipient_country IS NOT NULL AND recipient_country IS DISTINCT FROM country_code AS crosses
FROM (SELECT DISTINCT * FROM payments)
