-- The stored table once all batches are merged.
SELECT * FROM {{current_booking_states}}
