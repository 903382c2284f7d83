-- Each home's mean occupancy in the slot of each of the next 365 days.
SELECT property_code, coming.day, avg(occupied) AS occupied
FROM {{retail_days}} coming JOIN {{slotted_history}} past USING (slot)
WHERE coming.day BETWEEN DATE '2018-02-01' AND DATE '2018-02-01' + 364 AND past.day < DATE '2018-02-01'
GROUP BY ALL
