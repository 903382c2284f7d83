-- Each home's span and the days missing from it.
SELECT property_code, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       max(day) - min(day) + 1 - count(*) AS n_missing_days, count(*) FILTER (gap > 0) AS n_gaps,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap,
       CAST(count(DISTINCT year(day)) FILTER (day < DATE '2018-02-01') - 1 AS INTEGER) AS num_years
FROM (SELECT *, lead(day) OVER (PARTITION BY property_code ORDER BY day) - day - 1 AS gap FROM property_days)
GROUP BY property_code
