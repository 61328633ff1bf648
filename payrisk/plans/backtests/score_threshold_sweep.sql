SELECT DISTINCT fraud_score AS threshold,
    count(*) FILTER (is_fraud) OVER from_top AS true_positives,
    count(*) FILTER (NOT is_fraud) OVER from_top AS false_positives,
    count(*) FILTER (is_fraud) OVER () - true_positives AS false_negatives,
    true_positives / (true_positives + false_positives) AS flag_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS flag_recall
FROM labelled_audit
WINDOW from_top AS (ORDER BY fraud_score DESC)
