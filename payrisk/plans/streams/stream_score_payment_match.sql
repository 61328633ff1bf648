SELECT record_id, transaction_id, fraud_score, scored_at,
    p.user_id, amount, currency, payment_rail, country_code, event_time
FROM score_records JOIN priced_payments p USING (transaction_id)
WHERE rules_triggered IS DISTINCT FROM ['VELOCITY']
    AND epoch_us(scored_at) - t BETWEEN -900000000 AND 3600000000
