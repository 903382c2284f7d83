-- Trailing occupancy over 28 and 364 calendar days.
SELECT property_code, day, count(*) OVER four_weeks AS n_days_28, avg(occupied) OVER four_weeks AS occupancy_28,
       count(*) OVER one_year AS n_days_364, avg(occupied) OVER one_year AS occupancy_364
FROM property_days
WINDOW four_weeks AS (PARTITION BY property_code ORDER BY day RANGE INTERVAL 27 DAYS PRECEDING),
       one_year AS (PARTITION BY property_code ORDER BY day RANGE INTERVAL 363 DAYS PRECEDING)
