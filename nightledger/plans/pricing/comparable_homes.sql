-- Each home's five most similar homes out of all pairs of its town, with the mean peak rates of both.
WITH homes AS (
    SELECT property_code, h.property_city, h.num_bedrooms::BIGINT AS num_bedrooms,
           list_distinct(list_transform(amenities, lambda name: nullif(lower(trim(name, ' ')), ''))) AS names
    FROM {{build_history}} h JOIN {{latest_details}} USING (property_code)
    QUALIFY day = max(day) OVER (PARTITION BY property_code)
), priced_days AS (
    SELECT property_code, [mon, tue, wed, thu, fri, sat, sun][isodow(day)] AS rate
    FROM (SELECT DATE '2018-06-01' + CAST(unnest(range(153)) AS INTEGER) AS day)
    JOIN season_rates ON day BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY property_code, day ORDER BY start_date DESC, season, row_no DESC) = 1
), posted AS (
    SELECT property_code AS code, avg(rate) AS rate FROM priced_days GROUP BY ALL
), pairs AS (
    SELECT a.property_code, b.property_code AS peer_code,
           len(list_intersect(a.names, b.names)) / len(list_distinct(a.names || b.names)) AS similarity
    FROM homes a JOIN homes b USING (property_city)
    WHERE a.property_code <> b.property_code AND abs(a.num_bedrooms - b.num_bedrooms) <= 1
      AND list_has_any(a.names, b.names)
)
SELECT property_code,
       CAST(row_number() OVER (PARTITION BY property_code ORDER BY similarity DESC, peer_code) AS INTEGER) AS position,
       peer_code, similarity, own.rate AS posted_rate, peer.rate AS peer_rate
FROM pairs
LEFT JOIN posted own ON own.code = property_code
LEFT JOIN posted peer ON peer.code = peer_code
QUALIFY position <= 5
