WITH per_incident AS (
    SELECT scenario, min(epoch_us(scored_at)) AS scored,
        min(epoch_us(scored_at)) FILTER (len(rules_triggered) > 0) AS detected
    FROM fraud_labels LEFT JOIN score_records USING (transaction_id)
    GROUP BY scenario, incident_id
)
SELECT scenario, count(*) AS incidents,
    count(scored) AS scored_incidents,
    count(detected) AS detected_incidents,
    detected_incidents / nullif(scored_incidents, 0) AS detection_rate,
    detection_rate > 0.8 AS meets_target,
    avg(detected - scored) / 1e6 AS avg_seconds_to_detect
FROM per_incident
GROUP BY scenario
