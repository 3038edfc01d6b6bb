WITH rates AS (
    SELECT plant_id, fruit_type, date_trunc('hour', datetime) AS hour_ts, w_compressor_kw AS power,
        rh_room * 610.78 * exp(17.27 * t_room / nullif(t_room + 237.3, 0)) AS vapour_in,
        rh_evap_out * 610.78 * exp(17.27 * t_evap_out_air / nullif(t_evap_out_air + 237.3, 0))
            AS vapour_out,
        0.622 * vapour_in / nullif(p_pa - vapour_in, 0)
            - 0.622 * vapour_out / nullif(p_pa - vapour_out, 0) AS dried,
        m_dot_evap_air_kg_s * if(dried < 0, 0, dried) AS condensed,
        condensed * (2501 - 2.361 * t_room) AS latent,
        1.006 * m_dot_evap_air_kg_s * (t_evap_in_air - t_evap_out_air) AS sensible,
        latent + sensible + power IS NOT NULL AS counts
    FROM ${readings_with_weather} WHERE cooling_call = 1
)
SELECT plant_id, fruit_type, hour_ts, count(*) FILTER (counts) AS readings,
    avg(sensible) FILTER (counts) AS q_sensible_kw, avg(latent) FILTER (counts) AS q_latent_kw,
    avg(power) FILTER (counts) AS w_compressor_kw,
    sum(10 * condensed) FILTER (counts) AS condensate_kg,
    (q_sensible_kw + q_latent_kw) / nullif(w_compressor_kw, 0) AS total_cop,
    q_sensible_kw / nullif(q_sensible_kw + q_latent_kw, 0) AS sensible_heat_ratio
FROM rates
GROUP BY plant_id, fruit_type, hour_ts
