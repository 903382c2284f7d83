-- The vector position of each category's level, with levels from the days before 2017.
WITH levels AS (
    SELECT list_sort(list_distinct(coalesce(list(COLUMNS([
               'property_code', 'property_city', 'property_zip', 'series', 'num_guests', 'num_bedrooms',
               'num_bathrooms', 'season', 'min_nights'
           ])), [])))
    FROM property_days
    WHERE day < DATE '2017-01-01'
), ends AS (
    SELECT *, 3 + len(property_code) AS e1, e1 + len(property_city) AS e2, e2 + len(property_zip) AS e3,
           e3 + len(series) AS e4, e4 + len(num_guests) AS e5, e5 + len(num_bedrooms) AS e6,
           e6 + len(num_bathrooms) AS e7, e7 + len(season) AS e8, e8 + len(min_nights) AS e9
    FROM levels
)
SELECT d.property_code, day, CAST(coalesce(allows_pets, 0) AS DOUBLE) AS allows_pets,
       coalesce(manager_rating, 0) AS manager_rating, coalesce(property_rating, 0) AS property_rating, weekend,
       CAST(3 + list_position(l.property_code, d.property_code) AS INTEGER) AS property_code_pos,
       CAST(e1 + list_position(l.property_city, d.property_city) AS INTEGER) AS property_city_pos,
       CAST(e2 + list_position(l.property_zip, d.property_zip) AS INTEGER) AS property_zip_pos,
       CAST(e3 + list_position(l.series, d.series) AS INTEGER) AS series_pos,
       CAST(e4 + list_position(l.num_guests, d.num_guests) AS INTEGER) AS num_guests_pos,
       CAST(e5 + list_position(l.num_bedrooms, d.num_bedrooms) AS INTEGER) AS num_bedrooms_pos,
       CAST(e6 + list_position(l.num_bathrooms, d.num_bathrooms) AS INTEGER) AS num_bathrooms_pos,
       CAST(e7 + list_position(l.season, d.season) AS INTEGER) AS season_pos,
       CAST(e8 + list_position(l.min_nights, d.min_nights) AS INTEGER) AS min_nights_pos,
       CAST(e9 + 1 AS INTEGER) AS width
FROM property_days d, ends l
