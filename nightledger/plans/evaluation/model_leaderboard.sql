-- Log loss, accuracy and AUC by the rank-sum formula.
SELECT model, count(*) AS n_rows, avg(-ln(if(occupied = 1, p, 1 - p))) AS log_loss,
       avg(CAST((prob > 0.5) = (occupied = 1) AS INTEGER)) AS accuracy,
       (avg(mid_rank) FILTER (occupied = 1) - (sum(occupied) + 1) / 2) / nullif(sum(1 - occupied), 0) AS auc
FROM (
    SELECT *, least(greatest(prob, 1e-15), 1 - 1e-15) AS p, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM validation_scores
    WINDOW w AS (PARTITION BY model ORDER BY prob)
)
GROUP BY model
