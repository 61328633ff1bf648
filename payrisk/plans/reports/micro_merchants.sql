SELECT merchant_id,
    count(*) AS payment_count,
    count(DISTINCT user_id) AS payers,
    count(DISTINCT event_date) AS active_days,
    sum(amount_usd) AS total_usd,
    median(cents::DOUBLE) / 100 AS median_usd
FROM priced_payments
WHERE merchant_id IS NOT NULL
GROUP BY ALL
HAVING payment_count >= 20 AND median_usd < 5
