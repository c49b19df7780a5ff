WITH cells AS (
    SELECT sample_id, split, label, generate_subscripts(features, 1)::INT - 1 AS feature_idx,
           unnest(features)::DOUBLE AS x
    FROM wide_samples
    WHERE (split = 'cross_domain' OR split = 'train' AND label IN (0, 1))
      AND len(features) = 3600 AND len([x FOR x IN features IF isfinite(x)]) = 3600
), logged AS (
    SELECT *, sign(x) * ln(1 + abs(x)) AS v FROM cells
)
SELECT feature_idx,
       (avg(v) FILTER (split = 'train') - avg(v)) / stddev_pop(v) AS train_mean,
       stddev_pop(v) FILTER (split = 'train') / stddev_pop(v) AS train_std,
       (avg(v) FILTER (split <> 'train') - avg(v)) / stddev_pop(v) AS cross_mean,
       stddev_pop(v) FILTER (split <> 'train') / stddev_pop(v) AS cross_std,
       cross_mean - train_mean AS mean_gap
FROM logged
GROUP BY feature_idx
HAVING max(v) > min(v)
