SELECT p.transaction_id, p.user_id,
    (count(*) FILTER (p.t - seen.t BETWEEN 0 AND 3599999999))::INT AS seen_count_1h,
    (count(*) FILTER (p.t - seen.t BETWEEN 0 AND 86399999999))::INT AS seen_count_24h,
    bool_or(seen.t > p.t) AS out_of_order
FROM priced_payments p
    JOIN priced_payments seen ON seen.user_id = p.user_id AND seen.sent_at <= p.sent_at
GROUP BY ALL
