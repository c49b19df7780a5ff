SELECT coalesce(label::VARCHAR, '<NA>') AS target, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM mixed_records
GROUP BY label
