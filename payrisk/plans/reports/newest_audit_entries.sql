WITH entries AS (
    SELECT unnest(['all', 'risk_level', 'payment_rail', 'country_code']) AS list_kind,
        unnest(['all', risk_level, payment_rail, country_code]) AS list_value,
        transaction_id, transaction_time AS entry_time
    FROM scored_transactions
    UNION ALL
    SELECT 'rule_name', rule_name, transaction_id, triggered_at
    FROM rule_triggers
    WHERE triggered_at IS NOT NULL
)
SELECT list_kind, list_value, (row_number() OVER newest)::INT AS recency_rank,
    transaction_id, entry_time
FROM entries
WINDOW newest AS (PARTITION BY list_kind, list_value ORDER BY entry_time DESC, transaction_id)
QUALIFY recency_rank <= 20
