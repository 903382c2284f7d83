-- Runs of days on which a home has two or more live stays.
WITH nights AS {{live_nights}}, crowded AS (
    SELECT property_code, day, count(*) AS depth,
           day - CAST(row_number() OVER (PARTITION BY property_code ORDER BY day) AS INTEGER) AS run
    FROM nights
    GROUP BY property_code, day
    HAVING count(*) > 1
)
SELECT property_code, min(day) AS first_day, max(day) AS last_day, max(depth) AS peak_stays,
       count(DISTINCT reservation_id) AS n_stays
FROM crowded JOIN nights USING (property_code, day)
GROUP BY property_code, run
