SELECT transaction_id, rule_name, '1' AS rule_version,
    CASE rule_name
        WHEN 'NEW_DEVICE_HIGH_VALUE' THEN '{"observed":' || amount_usd || ',"threshold":200}'
        WHEN 'NEW_ACCOUNT_HIGH_VALUE' THEN '{"observed":' || amount_usd
            || ',"threshold":100,"account_age_days":' || account_age_days || '}'
        ELSE json_object('from', country_code, 'to', recipient_country)::TEXT
    END AS trigger_details,
    event_time AS triggered_at
FROM (SELECT *, unnest(base_rules) AS rule_name FROM fired_rules)
