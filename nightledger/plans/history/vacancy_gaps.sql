-- Runs of vacant days, and whether they are too short to sell.
WITH runs AS (
    SELECT property_code, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
           arg_min(min_nights, day) AS min_nights
    FROM (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY property_code ORDER BY day) AS INTEGER) AS run
        FROM property_days
        WHERE occupied = 0
    )
    GROUP BY property_code, run
)
SELECT r.*, coalesce(b.occupied = 1 AND a.occupied = 1 AND r.n_days < r.min_nights, false) AS is_orphan
FROM runs r
LEFT JOIN property_days b ON b.property_code = r.property_code AND b.day = r.first_day - 1
LEFT JOIN property_days a ON a.property_code = r.property_code AND a.day = r.last_day + 1
