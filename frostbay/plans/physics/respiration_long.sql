WITH cells AS (
    SELECT fruit, unnest([0, 5, 10, 15, 20, 25]) AS temperature_c,
        trim(unnest([r_0, r_5, r_10, r_15, r_20, r_25])) AS cell
    FROM respiration
)
SELECT fruit, temperature_c,
    if(regexp_full_match(cell, '[+-]?[0-9.]+'), try_cast(cell AS DOUBLE), NULL) AS rate,
    if(regexp_full_match(cell, '<[+-]?[0-9.]+'), try_cast(cell[2:] AS DOUBLE), NULL) AS upper_bound
FROM cells
