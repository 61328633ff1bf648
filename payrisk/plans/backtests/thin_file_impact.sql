SELECT
    CASE
        WHEN account_age_days BETWEEN 0 AND 6 THEN 'under_7'
        WHEN account_age_days BETWEEN 7 AND 29 THEN '7_to_29'
        WHEN account_age_days BETWEEN 30 AND 179 THEN '30_to_179'
        WHEN account_age_days >= 180 THEN '180_plus'
        ELSE 'unknown'
    END AS age_band,
    a.country_code,
    count(*) AS total_transactions,
    count(*) FILTER (NOT is_fraud) AS legitimate,
    count(*) FILTER (NOT is_fraud AND decision = 'DECLINE') AS legitimate_declined,
    count(*) FILTER (NOT is_fraud AND decision IN ('REVIEW', 'CHALLENGE')) AS legitimate_held,
    legitimate_declined / nullif(legitimate, 0) AS false_decline_rate
FROM labelled_audit a LEFT JOIN priced_payments USING (transaction_id)
GROUP BY age_band, a.country_code
