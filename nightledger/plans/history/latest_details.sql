-- The last reading of each home's page.
SELECT * FROM property_details QUALIFY row_no = max(row_no) OVER (PARTITION BY property_code)
