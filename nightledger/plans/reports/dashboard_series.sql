-- The days of each menu choice that have a baseline.
SELECT true AS is_portfolio, 'All Properties' AS choice, day, occupied, prob AS prob_1
FROM {{portfolio_year_report}}
WHERE occupied IS NOT NULL
UNION ALL
SELECT false, property_code, day, occupied, prob
FROM {{property_year_report}}
WHERE occupied IS NOT NULL AND property_code IN {{eligible_properties}}
