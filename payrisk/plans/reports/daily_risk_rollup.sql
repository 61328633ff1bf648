WITH priced AS (
    SELECT *, (transaction_time AT TIME ZONE 'UTC')::DATE AS txn_date,
        CASE currency
            WHEN 'THB' THEN 3500 WHEN 'IDR' THEN 1500000 WHEN 'PHP' THEN 5600 WHEN 'SGD' THEN 135
            WHEN 'KHR' THEN 410000 WHEN 'MYR' THEN 450 WHEN 'VND' THEN 2400000 ELSE 100
        END AS cents_per_usd,
        ((amount::DECIMAL(38, 2) * 20000)::HUGEINT + sign(amount) * cents_per_usd)
            // (2 * cents_per_usd) * 0.01 AS usd
    FROM scored_transactions
)
SELECT
    CASE grouping(txn_date, country_code, payment_rail)
        WHEN 0 THEN 'rail' WHEN 1 THEN 'country' WHEN 3 THEN 'day' ELSE 'total'
    END AS grain,
    txn_date, country_code, payment_rail,
    count(*) AS total_transactions,
    count(DISTINCT user_id) AS users,
    sum(usd) AS total_usd,
    count(*) FILTER (decision = 'DECLINE') AS declined_count,
    coalesce(sum(usd) FILTER (decision = 'DECLINE'), 0) AS declined_usd
FROM priced
GROUP BY ROLLUP (txn_date, country_code, payment_rail)
HAVING count(*) > 0
