-- The coming days of each listed home that have no rate line or several.
WITH days AS (
    SELECT property_code, DATE '2018-02-01' + CAST(unnest(range(365)) AS INTEGER) AS day
    FROM (SELECT DISTINCT property_code FROM listings WHERE property_code IS NOT NULL)
), covered AS (
    SELECT d.property_code, day, count(row_no) AS n
    FROM days d
    LEFT JOIN season_rates r ON d.property_code = r.property_code AND day BETWEEN start_date AND end_date
    GROUP BY ALL
), lines AS (
    SELECT property_code, count(*) AS n_all, count(*) FILTER (start_date <= end_date) AS n_sound
    FROM season_rates
    GROUP BY ALL
)
SELECT property_code, coalesce(n_all, 0) AS n_lines, coalesce(n_all - n_sound, 0) AS n_bad_lines,
       count(*) FILTER (n = 0) AS n_uncovered_days, count(*) FILTER (n > 1) AS n_overlap_days,
       min(day) FILTER (n = 0) AS first_uncovered_day
FROM covered LEFT JOIN lines USING (property_code)
GROUP BY ALL
