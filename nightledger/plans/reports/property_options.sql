-- The dashboard's menu.
SELECT row_number() OVER (ORDER BY property_code) AS position, property_code FROM {{eligible_properties}}
UNION ALL
SELECT 0, 'All Properties'
