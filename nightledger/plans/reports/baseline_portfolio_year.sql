-- The pooled baseline of the next 365 days, from the history that the bookings give.
WITH calendar AS {{retail_days}}, baseline AS (
    SELECT slot, count(*) AS n_days, avg(occupied) AS occupied
    FROM {{build_history}} JOIN calendar USING (day)
    WHERE day < DATE '2018-02-01'
    GROUP BY slot
)
SELECT day, n_days, occupied
FROM calendar JOIN baseline USING (slot)
WHERE day BETWEEN DATE '2018-02-01' AND DATE '2018-02-01' + 364
