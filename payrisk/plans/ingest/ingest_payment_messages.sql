SELECT * EXCLUDE (topic_partition, message_key, payload, received_at, reason, lacks_field)
FROM parsed_messages
WHERE reason IS NULL
