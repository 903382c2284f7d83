-- The daily history with each day's governing rate line.
SELECT h.*, r.season, coalesce(r.min_nights, 1) AS min_nights
FROM {{build_history}} h
LEFT JOIN season_rates r ON h.property_code = r.property_code AND h.day BETWEEN r.start_date AND r.end_date
QUALIFY row_number() OVER (PARTITION BY h.property_code, h.day ORDER BY r.start_date DESC, r.season, r.row_no DESC) = 1
