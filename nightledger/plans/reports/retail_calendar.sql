-- The retail calendar over the days that history and forecast span.
WITH seen AS (SELECT day FROM property_days UNION SELECT day FROM forecast_scores)
SELECT day, retail_year, month_no, week_no, day_no
FROM {{retail_days}}
WHERE day BETWEEN (SELECT min(day) FROM seen) AND (SELECT max(day) FROM seen)
