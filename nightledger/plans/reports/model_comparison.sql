-- Three forecasts and the baseline per home and for the portfolio.
WITH scores AS (
    SELECT DISTINCT * FROM forecast_scores
), forecasts AS (
    SELECT grouping(property_code) = 1 AS is_portfolio, coalesce(property_code, 'All Properties') AS choice, day,
           avg(prob) FILTER (model = 'gbt') AS gbt, avg(prob) FILTER (model = 'rf') AS rf,
           avg(prob) FILTER (model = 'lr') AS lr
    FROM scores
    GROUP BY day, ROLLUP (property_code)
), baselines AS (
    SELECT grouping(property_code) = 1 AS is_portfolio, coalesce(property_code, 'All Properties') AS choice, slot,
           avg(occupied) AS mean
    FROM {{slotted_history}}
    WHERE day < (SELECT min(day) FROM scores)
    GROUP BY slot, ROLLUP (property_code)
)
SELECT is_portfolio, choice, day,
       CASE WHEN count(mean) OVER (PARTITION BY is_portfolio, choice ORDER BY day) <= if(is_portfolio, 365, 366)
            THEN mean END AS occupied,
       gbt, rf, lr
FROM forecasts JOIN {{retail_days}} USING (day)
LEFT JOIN baselines USING (is_portfolio, choice, slot)
