-- After ten iterations, risk that left a seed k steps ago weighs 0.15 * 0.85^k, or 0.85^10 at k = 10.
WITH RECURSIVE links AS (
    SELECT user_id, recipient_id, count(*) OVER (PARTITION BY user_id) AS outgoing
    FROM payments
    WHERE recipient_id <> user_id
    GROUP BY user_id, recipient_id
), spread (account_id, steps, mass) AS (
    SELECT DISTINCT recipient_id, 0, 1::DOUBLE
    FROM payments SEMI JOIN fraud_labels USING (transaction_id)
    WHERE recipient_id <> user_id
    UNION ALL
    SELECT recipient_id, steps + 1, sum(0.85 * mass / outgoing)
    FROM spread JOIN links ON user_id = account_id
    WHERE steps < 10
    GROUP BY ALL
)
SELECT account_id,
    coalesce(min(steps) = 0, false) AS is_seed,
    coalesce(sum(mass * if(steps = 10, 1, 0.15)), 0) AS risk
FROM (SELECT DISTINCT unnest([user_id, recipient_id]) AS account_id FROM links)
    LEFT JOIN spread USING (account_id)
GROUP BY ALL
