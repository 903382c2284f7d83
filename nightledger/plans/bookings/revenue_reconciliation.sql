-- Nights and rent by the first rule that applies to them.
WITH nights AS (
    SELECT *, coalesce(rental_rate / n, 0) AS worth, arrival_date + CAST(unnest(range(n)) AS INTEGER) AS day
    FROM (SELECT *, greatest(coalesce(num_nights, 1), 1) AS n FROM reservations)
), fates AS (
    SELECT worth, CASE
        WHEN NOT EXISTS (FROM listings l WHERE l.property_code = n.property_code) THEN 'unlisted'
        WHEN property_code IN (SELECT property_code FROM property_rules WHERE is_excluded) THEN 'excluded'
        WHEN NOT EXISTS (FROM property_details d WHERE d.property_code = n.property_code) THEN 'no_details'
        WHEN arrival_date IS NULL THEN 'no_arrival'
        WHEN row_number() OVER (PARTITION BY property_code, day ORDER BY reservation_id, exported_at DESC) > 1
            THEN 'overlap'
        ELSE 'in_history' END AS fate
    FROM nights n
)
SELECT fate, count(*) AS n_nights, sum(worth) AS revenue FROM fates GROUP BY fate
