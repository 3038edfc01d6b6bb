SELECT plant_id, fruit_type, datetime::DATE AS date, count(*) AS readings,
    if(sum(t_evap_in_air - t_coil_ref) > 0,
        sum(t_evap_out_air - t_coil_ref) / sum(t_evap_in_air - t_coil_ref), NULL) AS bypass_factor,
    avg(t_evap_out_air - (t_coil_ref + 0.2 * (t_evap_in_air - t_coil_ref))) AS outlet_excess_c
FROM ${clean_readings} JOIN fruit_config USING (fruit_type)
WHERE cooling_call = 1 AND t_evap_in_air IS NOT NULL AND t_evap_out_air IS NOT NULL
GROUP BY ALL
