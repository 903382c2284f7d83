-- Which sources know each code.
SELECT property_code,
       (SELECT count(DISTINCT reservation_id) FROM reservations r WHERE r.property_code = c.property_code)
           AS n_reservations,
       EXISTS (FROM listings l WHERE l.property_code = c.property_code) AS is_listed,
       EXISTS (FROM property_details d WHERE d.property_code = c.property_code) AS has_details,
       EXISTS (FROM season_rates s WHERE s.property_code = c.property_code) AS has_rates,
       property_code IN (SELECT property_code FROM property_rules WHERE is_excluded) AS is_excluded,
       property_code IN {{valid_properties}} AS is_valid
FROM (
    SELECT property_code FROM reservations UNION SELECT property_code FROM listings
    UNION SELECT property_code FROM property_details UNION SELECT property_code FROM property_rules
    UNION SELECT property_code FROM season_rates
) c
WHERE property_code IS NOT NULL
