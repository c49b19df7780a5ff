SELECT repeat_no, sample_id, label,
       ((row_number() OVER (
           PARTITION BY repeat_no, label ORDER BY md5('42:' || repeat_no || ':' || sample_id)
       ) - 1) % 5)::INT AS fold
FROM (SELECT sample_id, label, unnest(range(10))::INT AS repeat_no FROM train_samples WHERE label IN (0, 1))
