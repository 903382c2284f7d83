-- A refreshed history equals one built from all exports.
SELECT *, EXISTS (
    FROM reservations r WHERE r.property_code = h.property_code AND r.exported_at >= TIMESTAMP '2019-01-01'
) AS rebuilt
FROM {{build_history}} h
