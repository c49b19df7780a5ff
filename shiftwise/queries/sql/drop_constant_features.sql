WITH cells AS (
    SELECT sample_id, split, label, generate_subscripts(features, 1)::INT - 1 AS feature_idx,
           unnest(features)::DOUBLE AS x
    FROM wide_samples
    WHERE split IN ('train', 'cross_domain')
), flags AS (
    SELECT feature_idx, coalesce(max(x) > min(x), false) AS kept,
           coalesce(max(x) FILTER (split = 'train') > min(x) FILTER (split = 'train'), false) AS varies_in_train
    FROM (SELECT range::INT AS feature_idx FROM range(3600))
    LEFT JOIN (SELECT * FROM cells WHERE isfinite(x)) USING (feature_idx)
    GROUP BY feature_idx
)
SELECT feature_idx, kept, CASE WHEN kept THEN sum(kept::INT) OVER (ORDER BY feature_idx) - 1 END::INT AS new_idx,
       varies_in_train
FROM flags
