-- The night that wins each home and day.
SELECT * FROM {{expand_stays}}
WHERE property_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY property_code, day ORDER BY reservation_id, exported_at DESC) = 1
