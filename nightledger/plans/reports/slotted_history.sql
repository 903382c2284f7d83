-- The daily table with each day's place in the retail calendar.
SELECT * FROM property_days JOIN {{retail_days}} USING (day)
