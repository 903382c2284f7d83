-- Bias and log loss per town, season and day type.
SELECT model, property_city, season, weekend, count(*) AS n_rows, avg(prob) AS mean_prob, avg(s.occupied) AS occupancy,
       avg(-ln(if(s.occupied = 1, p, 1 - p))) AS log_loss
FROM (SELECT *, least(greatest(prob, 1e-15), 1 - 1e-15) AS p FROM validation_scores) s
JOIN property_days USING (property_code, day)
GROUP BY ALL
