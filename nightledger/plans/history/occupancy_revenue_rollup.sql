-- Occupancy and rent by year, month and town, with subtotals.
SELECT CASE grouping(year, month, property_city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       year, month, property_city, count(DISTINCT property_code) AS n_properties, count(*) AS n_days,
       count(*) FILTER (occupied = 1) AS n_occupied, sum(daily_rental_rate) AS revenue,
       n_occupied / n_days AS occupancy, revenue / nullif(n_occupied, 0) AS avg_daily_rate,
       revenue / n_days AS revenue_per_day
FROM (SELECT *, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month FROM property_days)
WHERE day < DATE '2018-02-01'
GROUP BY ROLLUP (year, month, property_city)
HAVING count(*) > 0
