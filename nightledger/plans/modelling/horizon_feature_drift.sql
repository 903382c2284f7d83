-- How the horizon's categories differ from the training rows'.
WITH sides AS (
    SELECT *, false AS is_later FROM property_days WHERE day < DATE '2018-02-01'
    UNION ALL BY NAME
    SELECT *, true AS is_later FROM {{build_scoring_horizon}}
), levels AS (
    SELECT feature, level,
           count(*) FILTER (NOT is_later) / (SELECT count(*) FROM sides WHERE NOT is_later) AS train_share,
           count(*) FILTER (is_later) / (SELECT count(*) FROM sides WHERE is_later) AS later_share,
           level IS NOT NULL AND bool_and(is_later) AS is_unseen
    FROM (SELECT is_later, CAST(COLUMNS(* EXCLUDE (is_later)) AS VARCHAR) FROM sides)
    UNPIVOT INCLUDE NULLS (level FOR feature IN (
        property_code, property_city, property_zip, series, num_guests, num_bedrooms, num_bathrooms, season, min_nights
    ))
    GROUP BY feature, level
)
SELECT feature, count(*) FILTER (is_unseen) AS n_unseen_levels, sum(if(is_unseen, later_share, 0)) AS unseen_share,
       sum(if(level IS NULL, later_share, 0)) AS null_share, sum(abs(later_share - train_share)) / 2 AS shift
FROM levels
GROUP BY feature
