WITH counts AS (
    SELECT column_name, coalesce(text, '<NA>') AS category, count(*) AS n_rows
    FROM (
        SELECT station, grade, device_tag, collected_on, remark,
               CASE verified WHEN true THEN 'True' WHEN false THEN 'False' END AS verified
        FROM mixed_records
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category)::INT AS place,
       category, n_rows
FROM counts
QUALIFY place <= 20
