-- The scored days with their slots and counts.
SELECT day, month_no, week_no, day_no, count(*) AS n_rows, count(DISTINCT property_code) AS n_properties,
       min(day) OVER () AS start_date
FROM forecast_scores JOIN {{retail_days}} USING (day)
GROUP BY day, month_no, week_no, day_no
