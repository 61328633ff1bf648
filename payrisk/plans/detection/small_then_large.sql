SELECT p.transaction_id, p.user_id, p.event_time, p.amount_usd,
    count(*) AS probe_count,
    last(probe.transaction_id ORDER BY probe.t, probe.transaction_id) AS probe_transaction_id,
    last(probe.amount_usd ORDER BY probe.t, probe.transaction_id) AS probe_usd
FROM priced_payments p
    JOIN priced_payments probe
        ON probe.user_id = p.user_id AND probe.t >= p.t - 300000000 AND probe.t < p.t
WHERE p.cents > 50000 AND probe.cents < 1000
GROUP BY ALL
