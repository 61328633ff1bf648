SELECT transaction_id, amount, currency, amount_usd,
    cents_per_usd <> 100 OR currency IS NOT DISTINCT FROM 'USD' AS rate_known
FROM priced_payments
