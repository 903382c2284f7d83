-- Unlisted codes that are a listed code in other case or spacing.
WITH unlisted AS (
    SELECT property_code, count(DISTINCT reservation_id) AS n_stays, count(*) AS n_nights,
           sum(coalesce(rental_rate / n, 0)) AS revenue
    FROM {{live_nights}} ANTI JOIN listings USING (property_code)
    GROUP BY property_code
)
SELECT u.property_code, min(l.property_code) AS listed_code, n_stays, n_nights, revenue
FROM unlisted u
JOIN listings l ON lower(trim(regexp_replace(u.property_code, '\s+', ' ', 'g')))
                 = lower(trim(regexp_replace(l.property_code, '\s+', ' ', 'g')))
GROUP BY ALL
HAVING count(DISTINCT l.property_code) = 1
