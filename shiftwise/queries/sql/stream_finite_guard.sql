WITH samples AS (
    SELECT batch_id, measured_at, [*COLUMNS('^f[0-9][0-9]$')] AS features FROM cross_domain_samples
), faults AS (
    SELECT *, len([x FOR x IN features IF x IS NULL OR isnan(x)]) AS missing,
           len([x FOR x IN features IF isinf(x)]) AS infinite
    FROM samples
)
SELECT batch_id,
       count(*) FILTER (missing + infinite = 0) AS n_accepted, count(*) FILTER (missing + infinite > 0) AS n_rejected,
       sum(missing)::BIGINT AS n_nan, sum(infinite)::BIGINT AS n_inf,
       make_timestamp(epoch_us(max(measured_at))) AS last_measured_at
FROM faults
GROUP BY batch_id
