SELECT transaction_id,
    unnest(list_where(
        ['AMOUNT_ANOMALY', 'GEO_IMPOSSIBLE', 'SMALL_THEN_LARGE', 'ACCOUNT_TAKEOVER'],
        [
            anomalous, two_countries, probed,
            coalesce(is_first_device_txn AND cents >= 50000 AND country_code <> first_country, false)
        ]
    )) AS rule_name,
    user_id, event_time
FROM fired_rules
