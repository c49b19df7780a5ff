WITH cells AS (
    SELECT 'train' AS split, sample_id, feature, x
    FROM train_samples UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^f[0-9][0-9]$')))
    UNION ALL
    SELECT 'in_domain' AS split, sample_id, feature, x
    FROM in_domain_samples UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^f[0-9][0-9]$')))
), usable AS (
    SELECT * FROM cells QUALIFY bool_and(coalesce(isfinite(x), false)) OVER (PARTITION BY split, sample_id)
), moments AS (
    SELECT feature, CASE WHEN max(x) > min(x) THEN avg(x) ELSE min(x) END AS mean,
           CASE WHEN max(x) > min(x) THEN stddev_pop(x) ELSE 1 END AS deviation
    FROM usable
    WHERE split = 'train'
    GROUP BY feature
)
SELECT split, sample_id, feature, (x - mean) / deviation AS z FROM usable JOIN moments USING (feature)
