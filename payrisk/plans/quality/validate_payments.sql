WITH as_text AS (
    SELECT DISTINCT transaction_id, currency, payment_rail, transaction_type, device_id, device_type,
        country_code, account_age_days::TEXT AS account_age_days, txn_time::TEXT AS txn_time
    FROM payments
)
SELECT transaction_id, field_name,
    if(found_value IS NULL, 'missing', 'unknown_value') AS problem,
    found_value
FROM as_text
    UNPIVOT INCLUDE NULLS (found_value FOR field_name IN (COLUMNS(* EXCLUDE (transaction_id))))
WHERE found_value IS NULL OR NOT list_contains(
    CASE field_name
        WHEN 'currency' THEN ['THB', 'IDR', 'PHP', 'SGD', 'USD', 'KHR', 'MYR', 'VND']
        WHEN 'payment_rail' THEN [
            'PROMPTPAY', 'QRIS', 'GCASH', 'PAYMAYA', 'PAYNOW', 'KHQR', 'DUITNOW', 'CARD',
            'BANK_TRANSFER', 'WALLET_TRANSFER'
        ]
        WHEN 'transaction_type' THEN [
            'PAYMENT', 'P2P_TRANSFER', 'MERCHANT_PAYMENT', 'BILL_PAYMENT', 'TOP_UP', 'WITHDRAWAL',
            'REMITTANCE', 'QR_PAYMENT'
        ]
        WHEN 'device_type' THEN ['MOBILE_APP', 'WEB', 'POS', 'ATM', 'API']
    END,
    found_value
)
