WITH scores AS (
    SELECT DISTINCT score_id, run_id, repeat_no, fold, label, probability
    FROM score_log
    WHERE label IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1
), outcomes AS (
    SELECT run_id, step / 1000 AS threshold, sum(label) AS positives, sum(1 - label) AS negatives,
           count(*) FILTER (label = 1 AND probability >= step / 1000) AS true_positives,
           count(*) FILTER (label = 0 AND probability < step / 1000) AS true_negatives
    FROM (SELECT *, unnest(range(100, 901)) AS step FROM scores)
    GROUP BY run_id, step
)
SELECT run_id, threshold, (true_positives / positives + true_negatives / negatives) / 2 AS balanced_accuracy,
       true_positives, true_negatives
FROM outcomes
WHERE positives > 0 AND negatives > 0
QUALIFY row_number() OVER (
    PARTITION BY run_id ORDER BY true_positives * negatives + true_negatives * positives DESC, threshold
) = 1
