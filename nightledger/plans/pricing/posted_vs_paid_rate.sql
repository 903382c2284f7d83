-- Each live stay priced night by night.
WITH priced AS (
    SELECT s.*, min_nights, [mon, tue, wed, thu, fri, sat, sun][isodow(day)] AS posted_rate
    FROM {{live_nights}} s
    LEFT JOIN season_rates r ON s.property_code = r.property_code AND day BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY reservation_id, day ORDER BY start_date DESC, season, row_no DESC) = 1
)
SELECT reservation_id, property_code, n AS n_nights, count(posted_rate) AS n_priced_nights,
       sum(posted_rate) AS posted_total, rental_rate,
       count(*) FILTER (day = arrival_date AND n < min_nights) > 0 AS below_min_nights
FROM priced
GROUP BY ALL
