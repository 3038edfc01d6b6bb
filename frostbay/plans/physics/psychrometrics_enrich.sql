SELECT plant_id, fruit_type, datetime,
    rh_room * 610.78 * exp(17.27 * t_room / nullif(t_room + 237.3, 0)) AS vapour_pressure_pa,
    p_pa AS pressure_pa,
    0.622 * vapour_pressure_pa / nullif(p_pa - vapour_pressure_pa, 0) AS humidity_ratio,
    610.78 * exp(17.27 * t_pulp / nullif(t_pulp + 237.3, 0)) - vapour_pressure_pa AS vpd_pa,
    if(k_p * vpd_pa < 0, 0, k_p * vpd_pa) * 3.6e9 AS transpiration_g_per_tonne_h
FROM ${readings_with_weather} LEFT JOIN fruit_config USING (fruit_type)
