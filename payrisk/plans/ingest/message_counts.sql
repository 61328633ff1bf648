SELECT count(*) AS total_messages,
    count(*) FILTER (reason IS NULL) AS accepted,
    count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND lacks_field) AS incomplete
FROM parsed_messages
