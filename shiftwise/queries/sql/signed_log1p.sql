SELECT sample_id, feature,
       CASE WHEN NOT isfinite(x) OR 1 + abs(x) = 1 THEN x ELSE ln(1 + abs(x)) * x / (1 + abs(x) - 1) END AS log_value
FROM train_samples UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^f[0-9][0-9]$')))
