-- The confusion counts at every fifth percent.
SELECT model, threshold_pct,
       count(*) FILTER (prob > threshold_pct / 100 AND occupied = 1) AS true_pos,
       count(*) FILTER (prob > threshold_pct / 100 AND occupied = 0) AS false_pos,
       count(*) FILTER (prob <= threshold_pct / 100 AND occupied = 1) AS false_neg,
       count(*) FILTER (prob <= threshold_pct / 100 AND occupied = 0) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision, true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM (SELECT *, CAST(unnest(range(5, 100, 5)) AS INTEGER) AS threshold_pct FROM validation_scores)
GROUP BY model, threshold_pct
