-- The ten homes with the highest mean peak forecast.
SELECT CAST(row_number() OVER (ORDER BY round(avg(prob), 9) DESC, property_code) AS INTEGER) AS position,
       property_code, count(*) AS n_days, avg(prob) AS avg_prob
FROM {{production_scores}}
WHERE month(day) BETWEEN 6 AND 10
GROUP BY property_code
QUALIFY position <= 10
