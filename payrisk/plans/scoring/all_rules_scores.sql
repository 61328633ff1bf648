WITH flagged AS (
    SELECT transaction_id, [
        new_device, new_account, crosses, too_fast, anomalous, two_countries, probed,
        coalesce(is_first_device_txn AND cents >= 50000 AND country_code <> home_country, false)
    ] AS fired
    FROM fired_rules LEFT JOIN user_accounts USING (user_id)
)
SELECT transaction_id,
    list_where([
        'NEW_DEVICE_HIGH_VALUE', 'NEW_ACCOUNT_HIGH_VALUE', 'CROSS_BORDER', 'VELOCITY_1H',
        'AMOUNT_ANOMALY', 'GEO_IMPOSSIBLE', 'SMALL_THEN_LARGE', 'ACCOUNT_TAKEOVER'
    ], fired) AS rules_triggered,
    least(1, coalesce(list_sum(list_where([0.3, 0.2, 0.1, 0.4, 0.3, 0.5, 0.4, 0.5], fired)), 0))
        ::DECIMAL(5, 4) AS fraud_score
FROM flagged
