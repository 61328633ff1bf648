WITH listed AS (
    SELECT DISTINCT transaction_id, unnest(list_distinct(rules_triggered)) AS rule_name,
        true AS is_listed
    FROM scored_transactions
), logged AS (
    SELECT transaction_id, rule_name, count(*) AS n
    FROM rule_triggers SEMI JOIN scored_transactions USING (transaction_id)
    GROUP BY ALL
)
SELECT transaction_id, rule_name, coalesce(n, 0) AS logged_rows,
    CASE
        WHEN n IS NULL THEN 'not_logged'
        WHEN is_listed IS NULL THEN 'not_listed'
        WHEN n > 1 THEN 'logged_repeatedly'
    END AS problem
FROM listed FULL JOIN logged USING (transaction_id, rule_name)
WHERE problem IS NOT NULL
