-- Each town's retail weeks beside the same homes' days a year before.
SELECT d.property_city, d.retail_year, d.week_no, count(*) AS n_days,
       avg(d.occupied) AS occupancy, avg(p.occupied) AS prior_occupancy,
       sum(d.daily_rental_rate) AS revenue, sum(p.daily_rental_rate) AS prior_revenue
FROM {{slotted_history}} d
JOIN {{slotted_history}} p
    ON p.property_code = d.property_code AND p.slot = d.slot AND p.retail_year = d.retail_year - 1
GROUP BY ALL
