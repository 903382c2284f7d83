-- The homes with more than two years of history.
SELECT property_code FROM property_days GROUP BY property_code HAVING min(day) + 732 < DATE '2018-02-01'
