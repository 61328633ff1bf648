WITH RECURSIVE transfers AS (
    SELECT transaction_id, user_id, recipient_id, t FROM priced_payments WHERE recipient_id <> user_id
), chains AS (
    SELECT *, 0 AS hops, transaction_id AS source_transaction_id
    FROM transfers SEMI JOIN fraud_labels USING (transaction_id)
    UNION
    SELECT b.*, a.hops + 1, a.source_transaction_id
    FROM chains a
        JOIN transfers b ON b.user_id = a.recipient_id AND b.t > a.t AND b.t <= a.t + 86400000000
)
SELECT * EXCLUDE (t)
FROM chains
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY hops, source_transaction_id) = 1
