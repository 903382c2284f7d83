-- The mean forecast beside the pooled baseline.
WITH scores AS {{production_scores}}, baseline AS (
    SELECT slot, avg(occupied) AS mean FROM {{slotted_history}} WHERE day < (SELECT min(day) FROM scores) GROUP BY slot
)
SELECT day, CASE WHEN count(mean) OVER (ORDER BY day) <= 365 THEN mean END AS occupied, prob, 2 AS num_years
FROM (SELECT day, avg(prob) AS prob FROM scores GROUP BY day)
JOIN {{retail_days}} USING (day)
LEFT JOIN baseline USING (slot)
