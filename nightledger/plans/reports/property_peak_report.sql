-- Each home's peak forecast beside its scaled occupancy in the base year.
WITH scores AS {{production_scores}}, past AS (
    SELECT * FROM {{slotted_history}} WHERE day < (SELECT min(day) FROM scores)
)
SELECT property_code, day,
       CASE WHEN count(mean) OVER (PARTITION BY property_code ORDER BY day) <= 366 THEN mean / 2.5 END AS occupied,
       prob, CAST(coalesce(n_years, 0) - 1 AS INTEGER) AS num_years
FROM scores JOIN {{retail_days}} USING (day)
LEFT JOIN (SELECT property_code, slot, avg(occupied) AS mean FROM past WHERE year(day) = 2017 GROUP BY ALL)
    USING (property_code, slot)
LEFT JOIN (SELECT property_code, count(DISTINCT year(day)) AS n_years FROM past GROUP BY ALL) USING (property_code)
WHERE month(day) BETWEEN 6 AND 10
