WITH cells AS (
    SELECT 'train' AS split, sample_id, label, feature, x
    FROM train_samples UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^f[0-9][0-9]$')))
    WHERE label IN (0, 1)
    UNION ALL
    SELECT 'cross_domain' AS split, sample_id, NULL, feature, x
    FROM cross_domain_samples UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^f[0-9][0-9]$')))
    UNION ALL
    SELECT 'in_domain' AS split, sample_id, NULL, feature, x
    FROM in_domain_samples UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^f[0-9][0-9]$')))
), logged AS (
    SELECT split, sample_id, label, feature, sign(x) * ln(1 + abs(x)) AS v
    FROM cells
    QUALIFY bool_and(coalesce(isfinite(x), false)) OVER (PARTITION BY split, sample_id)
), pool AS (
    SELECT feature, avg(v) AS mean, stddev_pop(v) AS deviation
    FROM logged
    WHERE split <> 'in_domain'
    GROUP BY feature
    HAVING max(v) > min(v)
), aligned AS (
    SELECT split, sample_id, label, feature, (v - mean) / deviation AS z FROM logged JOIN pool USING (feature)
)
SELECT split, sample_id, feature, z FROM aligned
