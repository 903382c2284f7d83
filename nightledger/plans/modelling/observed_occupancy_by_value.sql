-- What partial_dependence shows beside the models' forecasts: the rows and occupancy of each feature value.
WITH training AS (FROM property_days WHERE day < DATE '2017-01-01'),
texts AS (
    UNPIVOT (SELECT occupied, property_city, property_zip, series, season FROM training)
    ON COLUMNS(* EXCLUDE occupied) INTO NAME feature VALUE text_value),
numbers AS (
    UNPIVOT (
        SELECT occupied, num_guests, num_bedrooms, num_bathrooms, min_nights, weekend,
            coalesce(allows_pets, 0) AS allows_pets, coalesce(manager_rating, 0) AS manager_rating,
            coalesce(property_rating, 0) AS property_rating
        FROM training)
    ON COLUMNS(* EXCLUDE occupied) INTO NAME feature VALUE number_value)
SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY text_value, number_value))::INT AS position,
    text_value, number_value, count(*) AS n_rows, avg(occupied) AS occupancy
FROM (FROM texts UNION ALL BY NAME FROM numbers)
GROUP BY feature, text_value, number_value
