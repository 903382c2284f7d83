-- The periods over which a home kept its town, zip and series.
WITH arrivals AS (
    SELECT * FROM reservations
    WHERE property_code IS NOT NULL AND arrival_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_code, arrival_date ORDER BY reservation_id, exported_at DESC) = 1
), changes AS (
    SELECT *, row_number() OVER w = 1
              OR property_city IS DISTINCT FROM lag(property_city) OVER w
              OR property_zip IS DISTINCT FROM lag(property_zip) OVER w
              OR series IS DISTINCT FROM lag(series) OVER w AS changed
    FROM arrivals
    WINDOW w AS (PARTITION BY property_code ORDER BY arrival_date)
), periods AS (
    SELECT property_code, min(arrival_date) AS valid_from, property_city, property_zip, series, count(*) AS n_arrivals
    FROM (SELECT *, count_if(changed) OVER (PARTITION BY property_code ORDER BY arrival_date) AS period FROM changes)
    GROUP BY property_code, period, property_city, property_zip, series
)
SELECT property_code, valid_from,
       lead(valid_from) OVER (PARTITION BY property_code ORDER BY valid_from) - 1 AS valid_to,
       property_city, property_zip, series, n_arrivals
FROM periods
