-- The correlation of each forecast with the baseline.
SELECT is_portfolio, choice, model, count(occupied + forecast) AS n_days,
       CASE WHEN count(DISTINCT round(occupied, 12)) FILTER (forecast IS NOT NULL) > 1
             AND count(DISTINCT round(forecast, 12)) FILTER (occupied IS NOT NULL) > 1
            THEN corr(occupied, forecast) END AS correlation
FROM (SELECT *, unnest(['gbt', 'rf', 'lr']) AS model, unnest([gbt, rf, lr]) AS forecast FROM {{model_comparison}})
GROUP BY ALL
