WITH scores AS (
    SELECT DISTINCT score_id, run_id, repeat_no, fold, label, probability
    FROM score_log
    WHERE label IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1
), runs AS (
    SELECT run_id, count(*) AS n, avg(label) AS positive_rate, list(probability ORDER BY probability) AS ordered,
           ((n - 1) * sum(1 - label))::BIGINT AS numerator
    FROM scores
    GROUP BY run_id
), chosen AS (
    SELECT *, ordered[numerator // n + 1] AS low, coalesce(ordered[numerator // n + 2], low) AS high,
           low + (numerator % n) / n * (high - low) AS threshold
    FROM runs
)
SELECT run_id, n AS n_rows, positive_rate, threshold, len([p FOR p IN ordered IF p >= threshold]) / n AS predicted_rate
FROM chosen
