-- Each home's mean occupancy per retail slot.
SELECT property_code, month_no, week_no, day_no, count(*) AS n_days, avg(occupied) AS occupied
FROM {{slotted_history}}
WHERE day < DATE '2018-02-01'
GROUP BY ALL
