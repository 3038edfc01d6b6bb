WITH hours AS (
    SELECT plant_id, fruit_type, date_trunc('hour', datetime) AS hour_ts,
        avg(1.006 * m_dot_evap_air_kg_s * (t_evap_in_air - t_evap_out_air)) AS q,
        avg(w_compressor_kw) AS power, avg(t_room) - 8 + 273.15 AS boiling
    FROM ${clean_readings} WHERE cooling_call = 1 GROUP BY ALL
), ideal AS (
    SELECT *, 0.55 * boiling / nullif(t_ambient + 12 + 273.15 - boiling, 0) AS carnot
    FROM hours LEFT JOIN ${ambient_hours} USING (plant_id, hour_ts)
)
SELECT plant_id, fruit_type, hour_ts, t_ambient, q / nullif(power, 0) AS measured_cop,
    if(carnot < 0.5, 0.5, carnot) AS theoretical_cop, theoretical_cop - measured_cop AS cop_gap,
    q / theoretical_cop AS expected_compressor_kw,
        expected_compressor_kw + q AS expected_condenser_kw
FROM ideal
