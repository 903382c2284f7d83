-- Each uncancelled booking state against the forecast for its nights.
WITH nights AS (
    SELECT *, arrival_date + CAST(unnest(range(greatest(coalesce(num_nights, 1), 1))) AS INTEGER) AS day
    FROM (SELECT DISTINCT * FROM reservations WHERE cancellation_date IS NULL)
)
SELECT reservation_id, exported_at, property_code, count(*) AS n_scored_nights, avg(prob) AS mean_prob,
       count(*) FILTER (prob <= 0.5) AS n_unlikely_nights
FROM nights JOIN {{production_scores}} USING (property_code, day)
GROUP BY ALL
