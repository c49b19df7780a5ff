WITH samples AS (
    SELECT 'train' AS split, [*COLUMNS('^f[0-9][0-9]$')] AS features FROM train_samples
    UNION ALL
    SELECT 'in_domain', [*COLUMNS('^f[0-9][0-9]$')] FROM in_domain_samples
    UNION ALL
    SELECT 'cross_domain', [*COLUMNS('^f[0-9][0-9]$')] FROM cross_domain_samples
), faults AS (
    SELECT *, len([x FOR x IN features IF x IS NULL OR isnan(x)]) AS missing,
           len([x FOR x IN features IF isinf(x)]) AS infinite
    FROM samples
)
SELECT split, count(features) AS n_rows,
       coalesce(sum(missing), 0)::BIGINT AS n_nan, coalesce(sum(infinite), 0)::BIGINT AS n_inf,
       count(*) FILTER (missing + infinite > 0) AS n_bad_rows, n_bad_rows = 0 AS passed
FROM (VALUES ('train'), ('in_domain'), ('cross_domain')) splits(split) LEFT JOIN faults USING (split)
GROUP BY split
