SELECT hour_start, payment_rail, country_code,
    count(*) AS total_transactions,
    count(*) FILTER (base_score >= 0.5) AS high_risk_count,
    coalesce(sum(amount_usd) FILTER (base_score >= 0.5), 0) AS high_risk_usd,
    avg(base_score) AS avg_fraud_score
FROM fired_rules
GROUP BY ALL
