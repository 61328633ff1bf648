-- A payment weighs as much as its rule was logged for it.
WITH firings AS (
    SELECT transaction_id, rule_name, count(*) AS times
    FROM rule_triggers
    WHERE triggered_at > TIMESTAMPTZ '2025-03-11 00:00:00+00'
    GROUP BY ALL
)
SELECT rule_name,
    sum(times)::BIGINT AS trigger_count,
    sum(if(decision = 'DECLINE', times, 0))::BIGINT AS decline_after_trigger,
    sum(times * fraud_score)::DOUBLE / sum(times) AS avg_score_when_triggered
FROM firings JOIN scored_transactions USING (transaction_id)
GROUP BY ALL
