-- The home's own baseline, else its town's, else the portfolio's.
WITH past AS (
    SELECT * FROM {{slotted_history}} WHERE day < DATE '2018-02-01'
), towns AS (
    SELECT property_code, property_city FROM past QUALIFY day = max(day) OVER (PARTITION BY property_code)
)
SELECT property_code, day,
       CASE WHEN own.n > 0 THEN 'property' WHEN town.n > 0 THEN 'city'
            WHEN everyone.n > 0 THEN 'portfolio' ELSE 'none' END AS source,
       coalesce(own.n, town.n, everyone.n, 0) AS n_days, coalesce(own.mean, town.mean, everyone.mean) AS occupied
FROM (SELECT DISTINCT property_code, day FROM forecast_scores)
JOIN {{retail_days}} USING (day)
LEFT JOIN towns USING (property_code)
LEFT JOIN (SELECT property_code, slot, count(*) AS n, avg(occupied) AS mean FROM past GROUP BY ALL) own
    USING (property_code, slot)
LEFT JOIN (SELECT property_city, slot, count(*) AS n, avg(occupied) AS mean FROM past GROUP BY ALL) town
    USING (property_city, slot)
LEFT JOIN (SELECT slot, count(*) AS n, avg(occupied) AS mean FROM past GROUP BY ALL) everyone USING (slot)
