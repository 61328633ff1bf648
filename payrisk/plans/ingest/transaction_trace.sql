SELECT transaction_id, user_id, amount, currency FROM parsed_messages WHERE reason IS NULL
