-- Every point of each model's ROC curve.
SELECT DISTINCT model, prob AS threshold,
       CAST(sum(occupied) OVER above AS BIGINT) AS true_pos, CAST(sum(1 - occupied) OVER above AS BIGINT) AS false_pos,
       true_pos / nullif(sum(occupied) OVER whole, 0) AS tpr, false_pos / nullif(sum(1 - occupied) OVER whole, 0) AS fpr
FROM validation_scores
WINDOW above AS (PARTITION BY model ORDER BY prob DESC), whole AS (PARTITION BY model)
