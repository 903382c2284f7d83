-- The codes that are listed and not excluded.
SELECT property_code FROM listings WHERE property_code IS NOT NULL
EXCEPT
SELECT property_code FROM property_rules WHERE is_excluded
