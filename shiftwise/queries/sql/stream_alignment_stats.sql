WITH cells AS (
    SELECT 'train' AS split, sample_id, label, feature, x
    FROM train_samples UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^f[0-9][0-9]$')))
    WHERE label IN (0, 1)
    UNION ALL
    SELECT 'cross_domain' AS split, sample_id, NULL, feature, x
    FROM cross_domain_samples UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^f[0-9][0-9]$')))
), logged AS (
    SELECT split, sample_id, label, feature, sign(x) * ln(1 + abs(x)) AS v
    FROM cells
    QUALIFY bool_and(coalesce(isfinite(x), false)) OVER (PARTITION BY split, sample_id)
)
SELECT feature, count(*) AS n_rows, max(v) > min(v) AS kept, avg(v) AS log_mean,
       CASE WHEN kept THEN stddev_pop(v) ELSE 0 END AS log_std
FROM logged
GROUP BY feature
