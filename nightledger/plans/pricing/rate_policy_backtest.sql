-- Each policy's occupancy and rent on the peak nights of 2017 whose lot was its pick.
WITH nights AS (SELECT * FROM {{nights_under_test}} WHERE is_peak), demand AS (
    SELECT coalesce(sum(x * y) / nullif(sum(x * x), 0), 0) AS slope
    FROM (SELECT (change_pct - avg(change_pct) OVER home) / 100 AS x, occupied - avg(occupied) OVER home AS y
          FROM nights WHERE year(day) < 2017 WINDOW home AS (PARTITION BY property_code))
), priced AS (
    SELECT n.occupied, change_pct, prob, [mon, tue, wed, thu, fri, sat, sun][isodow(day)] AS rate
    FROM nights n JOIN validation_scores USING (property_code, day)
    JOIN season_rates r ON n.property_code = r.property_code AND day BETWEEN start_date AND end_date
    WHERE year(day) = 2017 AND model = 'gbt'
    QUALIFY row_number() OVER (PARTITION BY n.property_code, day ORDER BY start_date DESC, season, row_no DESC) = 1
), picks AS (
    SELECT *, unnest(['posted', 'threshold', 'demand_model']) AS policy,
           unnest([0, if(prob > 0.6, 10, 0), best]) AS pick
    FROM (SELECT *, list_min([{loss: -round((100 + c) * greatest(least(prob + slope * c / 100, 1), 0), 6), c: c}
                              FOR c IN [-20, -10, 0, 10, 20]]).c AS best
          FROM priced, demand WHERE rate > 0)
)
SELECT policy, count(pick) AS n_nights, count(*) FILTER (pick = change_pct) AS n_matched,
       avg(occupied) FILTER (pick = change_pct) AS occupancy,
       avg(occupied * rate * (1 + change_pct / 100)) FILTER (pick = change_pct) AS rent_per_night
FROM (SELECT unnest(['posted', 'threshold', 'demand_model']) AS policy) LEFT JOIN picks USING (policy)
GROUP BY policy
