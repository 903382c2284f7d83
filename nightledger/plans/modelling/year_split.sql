-- Training years, the test year, and the homes that are new in it.
SELECT property_code, day, occupied,
       CASE WHEN year(day) < 2017 THEN 'train'
            WHEN min(year(day)) OVER (PARTITION BY property_code) < 2017 THEN 'test' ELSE 'cold' END AS split
FROM property_days
WHERE year(day) <= 2017
