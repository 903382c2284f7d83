-- Every whole change from -20 to 20 per cent is tried on every peak night.
WITH slopes AS (FROM {{price_sensitivity}} WHERE is_peak AND slope < -0.000001),
homes AS (
    SELECT property_code, arg_max(series, day) AS series FROM property_days WHERE day < '2018-02-01' GROUP BY ALL),
booked AS (
    SELECT property_code, day, true AS is_booked FROM {{live_nights}}
    UNION SELECT property_code, day, true FROM property_days WHERE occupied = 1),
nights AS (
    SELECT property_code, day, prob, posted_rate, coalesce(
        (SELECT slope FROM slopes WHERE NOT is_portfolio AND slopes.series = homes.series),
        (SELECT slope FROM slopes WHERE is_portfolio)) AS slope
    FROM {{rate_review_days}} LEFT JOIN homes USING (property_code) WHERE is_peak),
best AS (
    SELECT property_code, day, change::INT AS change_pct, least(greatest(prob + slope * change / 100, 0), 1) AS chance
    FROM nights, range(-20, 21) AS changes(change) WHERE slope IS NOT NULL AND posted_rate > 0
    QUALIFY row_number() OVER (
        PARTITION BY property_code, day ORDER BY round((100 + change) * chance, 6) DESC, abs(change), change) = 1)
SELECT property_code, day, prob, posted_rate, slope, change_pct,
    posted_rate * (1 + change_pct / 100) AS recommended_rate, recommended_rate * chance AS expected_rent,
    coalesce(is_booked, false) AS is_booked
FROM nights LEFT JOIN best USING (property_code, day) LEFT JOIN booked USING (property_code, day)
