-- The daily table after the late bookings are merged.
WITH nights AS (
    SELECT * FROM {{winning_nights}} SEMI JOIN property_days USING (property_code)
), spine AS (
    SELECT property_code, min(day) + CAST(unnest(range(max(day) - min(day) + 1)) AS INTEGER) AS day
    FROM (SELECT property_code, day FROM nights UNION ALL SELECT property_code, day FROM property_days)
    GROUP BY property_code
), merged AS (
    SELECT s.property_code, s.day, carried.property_city, carried.series, d AS stored, n AS night,
           CASE WHEN d.day IS NULL THEN 'inserted'
                WHEN d.occupied = 1 OR n.day IS NULL THEN 'kept' ELSE 'updated' END AS action
    FROM spine s
    ASOF LEFT JOIN property_days carried ON s.property_code = carried.property_code AND s.day >= carried.day
    LEFT JOIN property_days d ON s.property_code = d.property_code AND s.day = d.day
    LEFT JOIN nights n ON s.property_code = n.property_code AND s.day = n.day
)
SELECT property_code, day, property_city, series,
       if(action = 'kept', stored.reservation_type, night.reservation_type) AS reservation_type,
       if(action = 'kept', stored.daily_rental_rate, coalesce(night.daily_rental_rate, 0)) AS daily_rental_rate,
       if(action = 'kept', stored.occupied, coalesce(night.occupied, 0)) AS occupied, action
FROM merged
