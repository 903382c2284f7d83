-- The nights on the books once the whole stream is read.
SELECT property_code, day, count(*) AS n_stays, sum(coalesce(rental_rate / n, 0)) AS revenue
FROM {{live_nights}}
GROUP BY ALL
