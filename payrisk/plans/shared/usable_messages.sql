-- The messages that can be scored, with the outcome of the three weighted rules.
WITH priced AS (
    SELECT *,
        CASE currency
            WHEN 'THB' THEN 3500 WHEN 'IDR' THEN 1500000 WHEN 'PHP' THEN 5600 WHEN 'SGD' THEN 135
            WHEN 'KHR' THEN 410000 WHEN 'MYR' THEN 450 WHEN 'VND' THEN 2400000 ELSE 100
        END AS cents_per_usd,
        ((amount::DECIMAL(38, 2) * 20000)::HUGEINT + sign(amount) * cents_per_usd)
            // (2 * cents_per_usd) AS cents,
        coalesce(is_first_device_txn AND cents > 20000, false) AS new_device,
        coalesce(account_age_days < 7 AND cents > 10000, false) AS new_account,
        recipient_country IS NOT NULL AND recipient_country IS DISTINCT FROM country_code AS crosses
    FROM parsed_messages
    WHERE reason IS NULL AND NOT lacks_field
)
SELECT *,
    list_where(
        ['NEW_DEVICE_HIGH_VALUE', 'NEW_ACCOUNT_HIGH_VALUE', 'CROSS_BORDER'],
        [new_device, new_account, crosses]
    ) AS rules_triggered,
    (0.3 * new_device::INT + 0.2 * new_account::INT + 0.1 * crosses::INT)::DECIMAL(5, 4) AS fraud_score
FROM priced
