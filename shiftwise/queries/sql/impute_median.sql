WITH cells AS (
    SELECT row_id, column_name, x
    FROM (
        SELECT row_id, mass, extent, intensity, tilt, clock_hz, residue, gain, spare,
               pulses::DOUBLE AS pulses, stage_no::DOUBLE AS stage_no
        FROM mixed_records
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), medians AS (
    SELECT column_name, median(x) AS fill FROM cells WHERE isfinite(x) GROUP BY column_name
)
SELECT row_id, column_name, CASE WHEN isfinite(x) THEN x ELSE fill END AS cell_value,
       NOT coalesce(isfinite(x), false) AS imputed
FROM cells JOIN medians USING (column_name)
