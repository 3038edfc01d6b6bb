SELECT plant_id, fruit_type, minute_ts, t_room, t_pulp, rh_room, co2_ppm, t_evap_in_air,
    t_evap_out_air, rh_evap_out, m_dot_evap_air_kg_s, cooling_call, humidifier_call,
    stock AS stock_kg, humidity_ratio, free_m3, air_kg, leak_kg_s, ext_kg_s, int_kg_s, cross_flow,
    3600 * (leak_kg_s + cross_flow * (ext_kg_s + int_kg_s)) / nullif(air_kg, 0) AS air_changes_per_h
FROM ${room_minutes}
