-- Hourly figures of the `readings` that the enclosing query defines.
SELECT plant_id, fruit_type, date_trunc('hour', datetime) AS date, count(*) AS readings,
    avg(t_room) AS avg_t_room, avg(t_pulp) AS avg_t_pulp, avg(rh_room) AS avg_rh_room,
    avg(co2_ppm) AS avg_co2_ppm, avg(o2_pct) AS avg_o2_pct,
    sum(w_compressor_kw) / 360 AS compressor_energy_kwh,
    avg(cooling_call) AS one_hour_duty_cycle_cooling,
    avg(humidifier_call) AS one_hour_duty_cycle_humidifier,
    if(bool_or(cooling_call = 1), {
        output: avg(1.006 * m_dot_evap_air_kg_s * (t_evap_in_air - t_evap_out_air))
            FILTER (cooling_call = 1),
        power: avg(w_compressor_kw) FILTER (cooling_call = 1)}, NULL) AS cooling
FROM readings
GROUP BY ALL
