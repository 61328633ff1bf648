-- Each distinct payment with a flag per rule, and its outcome under the three weighted rules.
SELECT *,
    is_first_device_txn AND cents > 20000 AS new_device,
    coalesce(account_age_days < 7 AND cents > 10000, false) AS new_account,
    txn_count_1h > 10 AS too_fast,
    coalesce(cents * earlier_count > 3 * earlier_cents, false) AS anomalous,
    recent_countries > 1 AS two_countries,
    coalesce(cents > 50000 AND least_recent_cents < 1000, false) AS probed,
    list_where(
        ['NEW_DEVICE_HIGH_VALUE', 'NEW_ACCOUNT_HIGH_VALUE', 'CROSS_BORDER'],
        [new_device, new_account, crosses]
    ) AS base_rules,
    0.3 * new_device::INT + 0.2 * new_account::INT + 0.1 * crosses::INT AS base_score,
    1 + (base_score >= 0.3)::INT + (base_score >= 0.5)::INT AS band,
    ['LOW', 'MEDIUM', 'HIGH'][band] AS risk_level,
    ['APPROVE', 'CHALLENGE', 'REVIEW'][band] AS decision
FROM payment_history
