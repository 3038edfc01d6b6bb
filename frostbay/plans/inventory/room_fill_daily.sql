SELECT plant_id, fruit_type, event_ts::DATE AS date,
    greatest(max(greatest(level_kg, level_kg - in_kg + out_kg)), 0) AS peak_kg,
    greatest(arg_max(level_kg, event_ts), 0) AS closing_kg,
    peak_kg / 100000 AS fill_share,
    greatest(1 - peak_kg / 250 / 1800, 0.05) AS free_air_share
FROM ${inventory_level_series}
GROUP BY plant_id, fruit_type, date
