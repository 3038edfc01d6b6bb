SELECT plant_id, fruit_type, datetime, t_room, w_compressor_kw, t_ambient, rh_ambient, p_pa, ghi,
    wind_speed
FROM ${readings_with_weather}
