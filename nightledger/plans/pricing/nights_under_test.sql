-- The past days that the price test covers, with the change of the latest line.
SELECT d.property_code, day, series, occupied, change_pct, month(day) BETWEEN 6 AND 10 AS is_peak
FROM property_days d JOIN price_tests t ON d.property_code = t.property_code AND day BETWEEN start_date AND end_date
WHERE day < DATE '2018-02-01' AND change_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.property_code, day ORDER BY row_no DESC) = 1
