-- One row per night of every booking row.
SELECT reservation_id, exported_at, property_code, property_city, property_zip, series, reservation_type,
       arrival_date + CAST(unnest(range(n)) AS INTEGER) AS day, rental_rate / n AS daily_rental_rate, 1 AS occupied
FROM (SELECT *, greatest(coalesce(num_nights, 1), 1) AS n FROM reservations)
WHERE arrival_date IS NOT NULL
