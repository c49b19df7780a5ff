SELECT score_id, run_id, label,
       count(*) OVER run / (count(DISTINCT label) OVER run * count(*) OVER (PARTITION BY run_id, label)) AS weight
FROM (SELECT DISTINCT score_id, run_id, label FROM score_log WHERE label IN (0, 1))
WINDOW run AS (PARTITION BY run_id)
