-- Each known home's last attributes on each of the next 365 days.
WITH latest AS (
    SELECT * FROM property_days WHERE day < DATE '2018-02-01' QUALIFY day = max(day) OVER (PARTITION BY property_code)
), days AS (
    SELECT * EXCLUDE (day), DATE '2018-02-01' + CAST(unnest(range(365)) AS INTEGER) AS day FROM latest
)
SELECT h.property_code, day, CAST(month(day) AS INTEGER) AS month, property_city, property_zip, series, num_guests,
       num_bedrooms, num_bathrooms, allows_pets, manager_rating, property_rating,
       CAST(isodow(day) >= 5 AS DOUBLE) AS weekend, r.season, coalesce(r.min_nights, 1) AS min_nights
FROM days h
LEFT JOIN season_rates r ON h.property_code = r.property_code AND day BETWEEN r.start_date AND r.end_date
QUALIFY row_number() OVER (PARTITION BY h.property_code, day ORDER BY r.start_date DESC, r.season, r.row_no DESC) = 1
