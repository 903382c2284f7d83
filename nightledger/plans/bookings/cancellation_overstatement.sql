-- Days covered by any booking row against days covered by a live booking.
SELECT property_code, CAST(year(day) AS INTEGER) AS year, count(*) AS n_days_counted, count(is_live) AS n_days_live,
       (n_days_counted - n_days_live) / n_days_counted AS overstated_share
FROM (SELECT DISTINCT property_code, day FROM {{expand_stays}} WHERE property_code IS NOT NULL)
LEFT JOIN (SELECT DISTINCT property_code, day, true AS is_live FROM {{live_nights}}) USING (property_code, day)
GROUP BY 1, 2
