-- Every day of every managed home, by a date spine and an as-of join.
WITH nights AS (
    SELECT * FROM {{winning_nights}} WHERE property_code IN {{valid_properties}}
), spine AS (
    SELECT property_code, min(day) + CAST(unnest(range(max(day) - min(day) + 1)) AS INTEGER) AS day
    FROM nights
    GROUP BY property_code
)
SELECT s.property_code, s.day, coalesce(r.city_override, carried.property_city) AS property_city,
       coalesce(carried.property_zip, '55615') AS property_zip, coalesce(carried.series, 'Moderate') AS series,
       d.num_guests, d.num_bedrooms, d.num_bathrooms,
       CASE d.allows_pets WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS allows_pets,
       d.property_size, d.manager_rating, d.property_rating,
       CAST(year(s.day) AS INTEGER) AS year, CAST(month(s.day) AS INTEGER) AS month,
       CAST(isodow(s.day) >= 5 AS DOUBLE) AS weekend, n.reservation_type,
       coalesce(n.daily_rental_rate, 0) AS daily_rental_rate, coalesce(n.occupied, 0) AS occupied
FROM spine s
ASOF JOIN nights carried ON s.property_code = carried.property_code AND s.day >= carried.day
LEFT JOIN nights n ON s.property_code = n.property_code AND s.day = n.day
JOIN {{latest_details}} d ON s.property_code = d.property_code
LEFT JOIN property_rules r ON s.property_code = r.property_code
