WITH flags AS (
    SELECT transaction_id,
        base_score > 0 OR too_fast OR anomalous OR two_countries OR probed AS flagged
    FROM fired_rules
)
SELECT *, flagged_cases / nullif(cases, 0) AS flag_rate
FROM (
    SELECT scenario, count(DISTINCT incident_id) AS cases,
        count(DISTINCT incident_id) FILTER (flagged) AS flagged_cases
    FROM fraud_labels LEFT JOIN flags USING (transaction_id)
    GROUP BY ALL
    UNION ALL
    SELECT NULL, count(*), count(*) FILTER (flagged)
    FROM flags ANTI JOIN fraud_labels USING (transaction_id)
)
