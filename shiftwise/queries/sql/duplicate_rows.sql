WITH records AS (
    SELECT * REPLACE (
        if(isnan(mass), NULL, mass) AS mass,
        if(isnan(extent), NULL, extent) AS extent,
        if(isnan(intensity), NULL, intensity) AS intensity,
        if(isnan(tilt), NULL, tilt) AS tilt,
        if(isnan(clock_hz), NULL, clock_hz) AS clock_hz,
        if(isnan(residue), NULL, residue) AS residue,
        if(isnan(gain), NULL, gain) AS gain,
        if(isnan(spare), NULL, spare) AS spare
    )
    FROM mixed_records
), copies AS (
    SELECT * EXCLUDE (row_id), list(row_id ORDER BY row_id) AS row_ids FROM records GROUP BY ALL
)
SELECT unnest(row_ids[2:]) AS row_id, row_ids[1] AS first_row_id, len(row_ids) AS n_copies FROM copies
