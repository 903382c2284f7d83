-- The forecast's days with their flags and posted rates.
SELECT s.property_code, day, prob, prob > 0.5 AS above_50, prob > 0.6 AS above_60,
       month(day) BETWEEN 6 AND 10 AS is_peak, season, [mon, tue, wed, thu, fri, sat, sun][isodow(day)] AS posted_rate
FROM {{production_scores}} s
LEFT JOIN season_rates r ON s.property_code = r.property_code AND day BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY s.property_code, day ORDER BY start_date DESC, season, row_no DESC) = 1
