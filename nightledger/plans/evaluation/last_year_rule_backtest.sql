-- The model against last year's value and the slot's earlier mean.
WITH past AS {{slotted_history}}, guesses AS (
    SELECT s.day, s.occupied, s.prob, last_year.occupied AS last_year,
           (SELECT avg(occupied) FROM past p
            WHERE p.property_code = s.property_code AND p.slot = c.slot AND p.retail_year < c.retail_year) AS slot_mean
    FROM validation_scores s
    JOIN {{retail_days}} c USING (day)
    JOIN past last_year ON last_year.property_code = s.property_code AND last_year.slot = c.slot
        AND last_year.retail_year = c.retail_year - 1
    WHERE model = 'gbt'
)
SELECT method, month(day) BETWEEN 6 AND 10 AS is_peak, count(*) AS n_rows, avg((guess - occupied) ** 2) AS brier,
       avg(CAST((guess > 0.5) = (occupied = 1) AS INTEGER)) AS accuracy
FROM (
    SELECT *, unnest(['model', 'last_year', 'slot_mean']) AS method, unnest([prob, last_year, slot_mean]) AS guess
    FROM guesses
)
GROUP BY ALL
