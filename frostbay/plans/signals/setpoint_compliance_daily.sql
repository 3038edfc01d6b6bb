SELECT plant_id, fruit_type, datetime::DATE AS date, count(*) AS readings,
    avg((t_room > setpoint + 0.5)::INT) AS too_warm_share,
    avg((t_room < setpoint - 0.5)::INT) AS too_cold_share,
    avg(abs(t_room - setpoint)) AS mean_abs_error_c,
    avg((rh_room BETWEEN target_rh - 0.02 AND target_rh + 0.02)::INT) AS rh_in_band_share
FROM ${clean_readings} LEFT JOIN fruit_config USING (fruit_type)
GROUP BY ALL
