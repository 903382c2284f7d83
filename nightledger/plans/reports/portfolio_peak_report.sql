-- The mean peak forecast beside the scaled pooled occupancy of the base year.
WITH scores AS {{production_scores}}, baseline AS (
    SELECT slot, avg(occupied) AS mean
    FROM {{slotted_history}}
    WHERE day < (SELECT min(day) FROM scores) AND year(day) = 2017
    GROUP BY slot
)
SELECT day, CASE WHEN count(mean) OVER (ORDER BY day) <= 366 THEN mean / 2.5 END AS occupied, prob, 2 AS num_years
FROM (SELECT day, avg(prob) AS prob FROM scores WHERE month(day) BETWEEN 6 AND 10 GROUP BY day)
JOIN {{retail_days}} USING (day)
LEFT JOIN baseline USING (slot)
