WITH firings AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS total
    FROM (
        SELECT audit_id, decision, unnest(list_distinct(rules_triggered)) AS name
        FROM scored_transactions
    )
)
SELECT a.name AS rule_a, b.name AS rule_b, count(*) AS both_count,
    a.total AS a_count, b.total AS b_count,
    count(*) / (a.total + b.total - count(*)) AS jaccard,
    count(*) FILTER (a.decision = 'DECLINE') AS declined_count
FROM firings a JOIN firings b ON a.audit_id = b.audit_id AND a.name < b.name
GROUP BY a.name, b.name, a.total, b.total
