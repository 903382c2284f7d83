-- The portfolio's scaled base-year occupancy in the slot of each coming peak day.
SELECT coming.day, avg(occupied) / 2.5 AS occupied
FROM {{retail_days}} coming JOIN {{slotted_history}} past USING (slot)
WHERE coming.day BETWEEN DATE '2018-06-01' AND DATE '2018-10-31' AND year(past.day) = 2017
GROUP BY ALL
