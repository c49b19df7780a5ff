WITH cells AS (
    SELECT sample_id, split, label, generate_subscripts(features, 1)::INT - 1 AS feature_idx,
           unnest(features)::DOUBLE AS x
    FROM wide_samples
    WHERE features IS NOT NULL
), gaps AS (
    SELECT feature_idx, (SELECT count(*) FROM wide_samples) - count(x) AS n_missing
    FROM (SELECT range::INT AS feature_idx FROM range(3600))
    LEFT JOIN (SELECT * FROM cells WHERE NOT isnan(x)) USING (feature_idx)
    GROUP BY feature_idx
)
SELECT feature_idx, n_missing, 100 * n_missing / (SELECT count(*) FROM wide_samples) AS missing_pct,
       row_number() OVER (ORDER BY n_missing DESC, feature_idx)::INT AS place
FROM gaps
WHERE n_missing > 0
QUALIFY place <= 50
