-- The published forecast, repeated rows counted once.
SELECT DISTINCT property_code, day, prob FROM forecast_scores WHERE model = 'gbt'
