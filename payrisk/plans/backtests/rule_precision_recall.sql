SELECT rule_name, count(*) AS fired_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    count(*) FILTER (is_fraud AND list_unique(rules_triggered) = 1) AS sole_catch_count,
    fraud_count / fired_count AS rule_precision,
    fraud_count / (SELECT nullif(count(*), 0) FROM labelled_audit WHERE is_fraud) AS rule_recall
FROM (SELECT *, unnest(list_distinct(rules_triggered)) AS rule_name FROM labelled_audit)
GROUP BY rule_name
