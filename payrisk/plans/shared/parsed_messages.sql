-- Each message with its typed fields, and the reason if it is rejected.
WITH checked AS (
    -- Outside strings, DuckDB tolerates NaN, infinities and trailing commas, but JSON doesn't.
    SELECT *,
        CASE WHEN json_valid(payload) AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]'
        ) THEN payload::JSON END AS doc
    FROM payment_messages
), typed AS (
    SELECT *,
        doc ->> 'transaction_id' AS transaction_id,
        doc ->> 'user_id' AS user_id,
        try_cast(doc ->> 'amount' AS DECIMAL(18, 2)) AS amount,
        doc ->> 'currency' AS currency,
        doc ->> 'payment_rail' AS payment_rail,
        doc ->> 'transaction_type' AS transaction_type,
        doc ->> 'merchant_id' AS merchant_id,
        doc ->> 'merchant_category_code' AS merchant_category_code,
        doc ->> 'device_id' AS device_id,
        doc ->> 'device_type' AS device_type,
        doc ->> 'ip_address' AS ip_address,
        try_cast(doc ->> 'latitude' AS DOUBLE) AS latitude,
        try_cast(doc ->> 'longitude' AS DOUBLE) AS longitude,
        doc ->> 'country_code' AS country_code,
        doc ->> 'recipient_id' AS recipient_id,
        doc ->> 'recipient_country' AS recipient_country,
        try_cast(coalesce(doc ->> 'is_first_device_txn', 'false') AS BOOLEAN) AS is_first_device_txn,
        try_cast(doc ->> 'account_age_days' AS INTEGER) AS account_age_days,
        try(epoch_ms((doc ->> 'timestamp')::BIGINT)) AT TIME ZONE 'UTC' AS txn_time,
        try(epoch_ms((doc ->> 'event_time')::BIGINT)) AT TIME ZONE 'UTC' AS event_time
    FROM checked
)
SELECT * EXCLUDE (doc),
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'not_an_object'
        WHEN (amount IS NULL AND (doc ->> 'amount') IS NOT NULL)
            OR (latitude IS NULL AND (doc ->> 'latitude') IS NOT NULL)
            OR (longitude IS NULL AND (doc ->> 'longitude') IS NOT NULL)
            OR (account_age_days IS NULL AND (doc ->> 'account_age_days') IS NOT NULL)
            OR (txn_time IS NULL AND (doc ->> 'timestamp') IS NOT NULL)
            OR (event_time IS NULL AND (doc ->> 'event_time') IS NOT NULL)
            OR is_first_device_txn IS NULL THEN 'bad_value'
    END AS reason,
    transaction_id IS NULL OR user_id IS NULL OR amount IS NULL OR event_time IS NULL AS lacks_field
FROM typed
