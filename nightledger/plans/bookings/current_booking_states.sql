-- The most recently exported row of each booking.
SELECT * FROM reservations
QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY exported_at DESC) = 1
