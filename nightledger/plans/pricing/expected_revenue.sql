-- Expected nights and rent per home and month.
SELECT property_code, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS n_days,
       count(*) - count(posted_rate) AS n_unpriced_days, sum(prob) AS expected_nights,
       coalesce(sum(prob * posted_rate), 0) AS expected_revenue
FROM {{rate_review_days}}
GROUP BY ALL
