WITH cells AS (
    SELECT sample_id, split, label, generate_subscripts(features, 1)::INT - 1 AS feature_idx,
           unnest(features)::DOUBLE AS x
    FROM wide_samples
    WHERE split IN ('train', 'cross_domain')
)
SELECT feature_idx, count(x) AS n_values, var_samp(x) AS raw_variance,
       var_samp(sign(x) * ln(1 + abs(x))) AS log_variance
FROM (SELECT range::INT AS feature_idx FROM range(3600))
LEFT JOIN (SELECT * FROM cells WHERE isfinite(x)) USING (feature_idx)
GROUP BY feature_idx
