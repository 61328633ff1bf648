WITH measured AS (
    SELECT rule_name, rule_version,
        CASE WHEN json_valid(trigger_details) THEN trigger_details::JSON END AS doc,
        CASE WHEN json_type(doc, '$.observed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> 'observed')::DOUBLE END AS observed,
        CASE WHEN json_type(doc, '$.threshold') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> 'threshold')::DOUBLE END AS threshold,
        CASE WHEN threshold > 0 THEN observed / threshold END AS ratio
    FROM rule_triggers
)
SELECT rule_name, rule_version, count(*) AS trigger_count, count(ratio) AS measured_count,
    avg(ratio) AS avg_ratio, max(ratio) AS max_ratio
FROM measured
GROUP BY ALL
