WITH cells AS (
    SELECT row_id, column_name, x
    FROM (
        SELECT row_id, mass, extent, intensity, tilt, clock_hz, residue, gain, spare,
               pulses::DOUBLE AS pulses, stage_no::DOUBLE AS stage_no, label::DOUBLE AS label
        FROM mixed_records
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), ranges AS (
    SELECT column_name, min(x) - (min(x) = max(x))::INT / 2 AS low, max(x) + (min(x) = max(x))::INT / 2 AS high
    FROM cells
    WHERE isfinite(x)
    GROUP BY column_name
), counts AS (
    SELECT column_name, least(29, floor(30 * (x - low) / (high - low))) AS bin_no, count(*) AS n
    FROM cells JOIN ranges USING (column_name)
    WHERE isfinite(x)
    GROUP BY ALL
)
SELECT column_name, bin_no, low + bin_no * (high - low) / 30 AS bin_low,
       low + (bin_no + 1) * (high - low) / 30 AS bin_high, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (column_name, bin_no)
