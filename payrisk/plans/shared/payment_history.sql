-- Each distinct payment with its user's history, from plain sliding frames in microseconds.
SELECT *,
    (count(*) OVER last_hour)::INT AS txn_count_1h,
    (count(*) OVER last_day)::INT AS txn_count_24h,
    (count(*) OVER last_week)::INT AS txn_count_7d,
    avg(cents) OVER last_week / 100 AS txn_amount_avg_7d,
    max(amount_usd) OVER last_month AS txn_amount_max_30d,
    (count(DISTINCT merchant_id) OVER last_day)::INT AS unique_merchants_24h,
    (count(DISTINCT device_id) OVER last_month)::INT AS unique_devices_30d,
    avg(crosses::INT) OVER last_month AS cross_border_ratio_30d,
    row_number() OVER in_order AS payment_no,
    (t - lag(t) OVER in_order) // 1000000 AS time_since_last_txn_sec,
    CASE WHEN device_id IS NOT NULL THEN
        (t - min(t) OVER (PARTITION BY user_id, device_id)) // 86400000000
    END::INT AS device_age_days,
    count(*) OVER week_before AS earlier_count,
    sum(cents) OVER week_before AS earlier_cents,
    count(DISTINCT country_code) OVER half_hour AS recent_countries,
    min(cents) OVER minutes_before AS least_recent_cents,
    first_value(country_code IGNORE NULLS) OVER in_order AS first_country
FROM priced_payments
WINDOW
    in_order AS (PARTITION BY user_id ORDER BY t, transaction_id),
    last_hour AS (PARTITION BY user_id ORDER BY t RANGE 3599999999 PRECEDING),
    last_day AS (PARTITION BY user_id ORDER BY t RANGE 86399999999 PRECEDING),
    last_week AS (PARTITION BY user_id ORDER BY t RANGE 604799999999 PRECEDING),
    last_month AS (PARTITION BY user_id ORDER BY t RANGE 2591999999999 PRECEDING),
    half_hour AS (PARTITION BY user_id ORDER BY t RANGE 1800000000 PRECEDING),
    week_before AS (
        PARTITION BY user_id ORDER BY t RANGE BETWEEN 604799999999 PRECEDING AND 1 PRECEDING
    ),
    minutes_before AS (
        PARTITION BY user_id ORDER BY t RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING
    )
