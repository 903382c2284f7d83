-- The share of each town's monthly nights that was booked at each lead time.
SELECT property_city, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, lead_days,
       count(*) AS n_nights, count(*) FILTER (day - date_booked >= lead_days) AS n_booked,
       n_booked / n_nights AS booked_share
FROM (SELECT *, unnest([0, 7, 30, 60, 90, 180]) AS lead_days FROM {{live_nights}} WHERE date_booked IS NOT NULL)
GROUP BY 1, 2, 3, 4
