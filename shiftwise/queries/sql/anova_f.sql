WITH cells AS (
    SELECT sample_id, split, label, generate_subscripts(features, 1)::INT - 1 AS feature_idx,
           unnest(features)::DOUBLE AS x
    FROM wide_samples
    WHERE split = 'train' AND label IN (0, 1)
      AND len(features) = 3600 AND len([x FOR x IN features IF isfinite(x)]) = 3600
), logged AS (
    SELECT *, sign(x) * ln(1 + abs(x)) AS v FROM cells
), classes AS (
    SELECT feature_idx, label, count(*) AS n, avg(v) AS mean, min(v) AS low, max(v) AS high,
           CASE WHEN max(v) > min(v) THEN var_pop(v) * count(*) ELSE 0 END AS squares
    FROM logged
    GROUP BY feature_idx, label
), scores AS (
    SELECT feature_idx,
           CASE WHEN min(low) = max(high) OR count(*) < 2 OR sum(n) < 3 THEN NULL
                WHEN sum(squares) = 0 THEN 'Infinity'::DOUBLE
                ELSE (max(mean) - min(mean)) ^ 2 * product(n) / sum(n) / (sum(squares) / (sum(n) - 2))
           END AS f_score,
           max(mean) FILTER (label = 0) AS mean_0,
           max(mean) FILTER (label = 1) AS mean_1
    FROM classes
    GROUP BY feature_idx
)
SELECT * FROM scores
