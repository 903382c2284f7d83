-- The within-home regression of occupancy on the rate change, with errors clustered by home.
WITH nights AS {{nights_under_test}}, grouped AS (
    SELECT false AS is_portfolio, * FROM nights UNION ALL SELECT true, * REPLACE (NULL AS series) FROM nights
), centred AS (
    SELECT *, (change_pct - avg(change_pct) OVER home) / 100 AS x, occupied - avg(occupied) OVER home AS y
    FROM grouped WINDOW home AS (PARTITION BY is_portfolio, series, is_peak, property_code)
), fitted AS (
    SELECT *, sum(x * y) OVER whole / nullif(sum(x * x) OVER whole, 0) AS slope
    FROM centred WINDOW whole AS (PARTITION BY is_portfolio, series, is_peak)
), homes AS (
    SELECT is_portfolio, series, is_peak, slope, count(*) AS n, sum(x * x) AS xx, sum(x * (y - slope * x)) AS residual
    FROM fitted GROUP BY 1, 2, 3, 4, property_code
)
SELECT is_portfolio, series, is_peak, sum(n)::BIGINT AS n_nights, count(*) AS n_properties, slope,
       CASE WHEN count(*) FILTER (xx > 0) >= 2 THEN sqrt(sum(residual * residual)) / sum(xx) END AS std_error
FROM homes GROUP BY ALL
