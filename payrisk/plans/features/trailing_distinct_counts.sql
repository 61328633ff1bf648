SELECT transaction_id, user_id, unique_merchants_24h, unique_devices_30d FROM payment_history
