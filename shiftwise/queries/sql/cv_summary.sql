WITH scores AS (
    SELECT DISTINCT score_id, run_id, repeat_no, fold, label, probability
    FROM score_log
    WHERE label IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY run_id, repeat_no, fold ORDER BY probability)
           + (count(*) OVER (PARTITION BY run_id, repeat_no, fold, probability) - 1) / 2 AS average_rank
    FROM scores
), measured AS (
    SELECT run_id, repeat_no, fold, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
           avg(((probability > 0.5) = (label = 1))::INT) AS accuracy,
           (sum(label * average_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked
    GROUP BY run_id, repeat_no, fold
)
SELECT run_id, count(*) AS n_folds, avg(accuracy) AS acc_mean, 2 * stddev_pop(accuracy) AS acc_spread,
       count(auc) AS n_auc_folds, avg(auc) AS auc_mean, 2 * stddev_pop(auc) AS auc_spread
FROM measured
GROUP BY run_id
