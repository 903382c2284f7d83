-- The problems of each distinct booking row.
SELECT reservation_id, exported_at, problem, count(*) AS n_copies
FROM (
    SELECT *, 'no_code' AS problem FROM reservations WHERE property_code IS NULL
    UNION ALL
    SELECT *, 'unlisted_code' FROM reservations ANTI JOIN listings USING (property_code) WHERE property_code IS NOT NULL
    UNION ALL
    SELECT *, 'no_arrival' FROM reservations WHERE arrival_date IS NULL
    UNION ALL
    SELECT *, 'bad_nights' FROM reservations WHERE num_nights IS NULL OR num_nights < 1
    UNION ALL
    SELECT *, 'bad_rate' FROM reservations WHERE rental_rate IS NULL OR rental_rate < 0
)
GROUP BY ALL
