-- Pooled occupancy of the homes with and without each amenity.
WITH homes AS (
    SELECT property_code, list_transform(coalesce(amenities, []), lambda name: lower(trim(name, ' '))) AS names,
           count(*) AS n_days, sum(occupied) AS n_occupied
    FROM {{latest_details}} JOIN property_days USING (property_code)
    WHERE day < DATE '2018-02-01'
    GROUP BY 1, 2
)
SELECT amenity,
       (SELECT count(*) FROM homes WHERE list_contains(names, amenity)) AS n_properties,
       (SELECT sum(n_occupied) / sum(n_days) FROM homes WHERE list_contains(names, amenity)) AS occupancy_with,
       (SELECT sum(n_occupied) / sum(n_days) FROM homes WHERE NOT list_contains(names, amenity)) AS occupancy_without
FROM (SELECT DISTINCT unnest(names) AS amenity FROM homes)
WHERE amenity <> ''
