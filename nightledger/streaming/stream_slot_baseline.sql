-- Once the whole stream is read, the baseline equals the batch one.
SELECT * FROM {{slot_mean_portfolio}}
