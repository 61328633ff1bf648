WITH merged AS (
    SELECT event_time, user_id, amount, false AS added FROM priced_payments
    UNION ALL
    SELECT event_time, user_id, amount, true
    FROM usable_messages ANTI JOIN payments USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id) = 1
)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
    count(*) FILTER (NOT added) AS stored_payments,
    count(*) FILTER (added) AS added_payments,
    count(DISTINCT user_id) AS users,
    sum(amount) AS amount_checksum
FROM merged
GROUP BY ALL
