SELECT transaction_id, user_id, event_time, country_code,
    list_sort(list_distinct(list(country_code) OVER half_hour)) AS countries
FROM priced_payments
WINDOW half_hour AS (PARTITION BY user_id ORDER BY t RANGE 1800000000 PRECEDING)
QUALIFY len(countries) > 1
