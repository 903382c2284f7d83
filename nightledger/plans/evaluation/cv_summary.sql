-- The spread of each model's AUC over its folds.
WITH folds AS (
    SELECT model, fold,
           (avg(mid_rank) FILTER (occupied = 1) - (sum(occupied) + 1) / 2) / nullif(sum(1 - occupied), 0) AS auc
    FROM (
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
        FROM validation_scores
        WINDOW w AS (PARTITION BY model, fold ORDER BY prob)
    )
    GROUP BY model, fold
)
SELECT model, count(auc) AS n_folds, avg(auc) AS cv_mean, stddev_pop(auc) AS cv_std, min(auc) AS cv_min,
       max(auc) AS cv_max
FROM folds
GROUP BY model
