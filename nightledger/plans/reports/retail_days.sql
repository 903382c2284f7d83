-- The retail year and slot of every day from 2000 to 2040, counted from each year's first Sunday.
WITH days AS (
    SELECT CAST(unnest(range(DATE '2000-01-01', DATE '2041-01-01', INTERVAL 1 DAY)) AS DATE) AS day
), starts AS (
    SELECT day AS year_start FROM days WHERE isodow(day) = 7 AND strftime(day, '%m-%d') BETWEEN '01-29' AND '02-04'
)
SELECT day, CAST(year(year_start) AS INTEGER) AS retail_year, CAST(day - year_start AS INTEGER) AS slot,
       slot // 7 + 1 AS week_no, slot % 7 + 1 AS day_no,
       CAST(len([week FOR week IN [1, 5, 10, 14, 18, 23, 27, 31, 36, 40, 44, 49] IF week <= week_no]) AS INTEGER)
           AS month_no
FROM days ASOF JOIN starts ON day >= year_start
