WITH scores AS (
    SELECT DISTINCT score_id, run_id, repeat_no, fold, label, probability
    FROM score_log
    WHERE label IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1
)
SELECT run_id, repeat_no, fold, count(*) AS n_rows,
       count(*) FILTER ((probability > 0.5) = (label = 1)) AS n_correct,
       n_correct / n_rows AS accuracy
FROM scores
GROUP BY run_id, repeat_no, fold
