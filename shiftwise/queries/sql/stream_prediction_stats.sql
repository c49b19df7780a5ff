SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS score_day, count(*) AS n_rows,
       avg(probability) AS mean_probability, stddev_pop(probability) AS std_probability,
       count(*) FILTER (probability > 0.5) AS n_positive, count(*) FILTER (probability <= 0.5) AS n_negative
FROM (SELECT DISTINCT * FROM score_log)
WHERE scored_at IS NOT NULL AND isfinite(probability) AND probability BETWEEN 0 AND 1
GROUP BY run_id, score_day
