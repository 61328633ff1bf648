WITH flagged AS (
    SELECT transaction_id, [
        crosses,
        transaction_type IS NOT DISTINCT FROM 'WITHDRAWAL'
            AND hour(event_time AT TIME ZONE 'UTC') BETWEEN 15 AND 22,
        merchant_category_code IS NOT DISTINCT FROM '7995',
        ip_address IS NULL AND latitude IS NULL
    ] AS fired
    FROM priced_payments
)
SELECT transaction_id,
    list_where(['CROSS_BORDER', 'NIGHT_WITHDRAWAL', 'RISKY_CATEGORY', 'NO_ORIGIN'], fired)
        AS rules_triggered,
    least(1, coalesce(list_sum(list_where([0.1, 0.35, 0.6, 0.5], fired)), 0))::DECIMAL(5, 4)
        AS fraud_score
FROM flagged
