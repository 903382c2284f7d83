-- Weekly booking activity once the whole stream is read.
SELECT CAST(date_trunc('week', exported_at + INTERVAL 1 DAY) AS DATE) - 1 AS week_start, property_city,
       count(*) AS n_updates, count(cancellation_date) AS n_cancellations,
       CAST(sum(if(cancellation_date IS NULL, greatest(coalesce(num_nights, 1), 1), 0)) AS BIGINT) AS n_nights
FROM (SELECT DISTINCT * FROM reservations)
GROUP BY ALL
