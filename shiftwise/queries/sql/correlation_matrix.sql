WITH cells AS (
    SELECT row_id, column_name, x
    FROM (
        SELECT row_id, mass, extent, intensity, tilt, clock_hz, residue, gain, spare,
               pulses::DOUBLE AS pulses, stage_no::DOUBLE AS stage_no, label::DOUBLE AS label
        FROM mixed_records
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           CASE WHEN isfinite(a.x) AND isfinite(b.x) THEN a.x END AS x,
           CASE WHEN isfinite(a.x) AND isfinite(b.x) THEN b.x END AS y
    FROM cells a JOIN cells b USING (row_id)
)
SELECT column_a, column_b, count(x) AS n_rows,
       CASE WHEN max(x) > min(x) AND max(y) > min(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY column_a, column_b
