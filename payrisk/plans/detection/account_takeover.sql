SELECT transaction_id, user_id, event_time, country_code,
    coalesce(a.home_country, first_country) AS home_country,
    amount_usd
FROM payment_history LEFT JOIN user_accounts a USING (user_id)
WHERE is_first_device_txn AND cents >= 50000
    AND country_code <> coalesce(a.home_country, first_country)
