SELECT unnest(['avro', 'json', 'parquet']) AS file_format,
    * EXCLUDE (sent_at) REPLACE (
        date_trunc('millisecond', txn_time) AS txn_time,
        date_trunc('millisecond', event_time) AS event_time
    )
FROM (SELECT DISTINCT * FROM payments)
WHERE device_id IS NOT NULL AND country_code IS NOT NULL
    AND account_age_days IS NOT NULL AND txn_time IS NOT NULL
    AND isfinite(coalesce(latitude, 0)) AND isfinite(coalesce(longitude, 0))
    AND currency IN ('THB', 'IDR', 'PHP', 'SGD', 'USD', 'KHR', 'MYR', 'VND')
    AND payment_rail IN (
        'PROMPTPAY', 'QRIS', 'GCASH', 'PAYMAYA', 'PAYNOW', 'KHQR', 'DUITNOW', 'CARD',
        'BANK_TRANSFER', 'WALLET_TRANSFER'
    )
    AND transaction_type IN (
        'PAYMENT', 'P2P_TRANSFER', 'MERCHANT_PAYMENT', 'BILL_PAYMENT', 'TOP_UP', 'WITHDRAWAL',
        'REMITTANCE', 'QR_PAYMENT'
    )
    AND device_type IN ('MOBILE_APP', 'WEB', 'POS', 'ATM', 'API')
