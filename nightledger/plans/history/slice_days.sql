-- The peak season of the base year.
SELECT property_code, day, season, reservation_type, daily_rental_rate, occupied
FROM property_days
WHERE day < DATE '2018-02-01' AND month(day) BETWEEN 6 AND 10 AND year(day) = 2017
