-- One row per night of each booking whose current state has a home and an arrival and is not cancelled.
SELECT *, arrival_date + CAST(unnest(range(n)) AS INTEGER) AS day
FROM (SELECT *, greatest(coalesce(num_nights, 1), 1) AS n FROM {{current_booking_states}})
WHERE property_code IS NOT NULL AND arrival_date IS NOT NULL AND cancellation_date IS NULL
