SELECT transaction_id, user_id, event_time, amount_usd,
    earlier_count AS history_count,
    earlier_cents / earlier_count / 100 AS history_avg_usd
FROM payment_history
WHERE cents * earlier_count > 3 * earlier_cents
