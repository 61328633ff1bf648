SELECT DISTINCT p.transaction_id, p.payment_rail,
    r.country_code AS profile_country,
    r.currency AS profile_currency,
    p.country_code <> r.country_code AS wrong_country,
    p.currency <> r.currency AS wrong_currency,
    CASE WHEN p.currency = r.currency THEN amount < min_amount OR amount > max_amount END
        AS outside_limits,
    NOT list_contains(typical_mccs, merchant_category_code) AS unusual_category,
    CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN
        latitude NOT BETWEEN min_latitude AND max_latitude
        OR longitude NOT BETWEEN min_longitude AND max_longitude
    END AS outside_area
FROM payments p LEFT JOIN rail_profiles r USING (payment_rail)
