-- Every reading with the minute weather of its plant.
SELECT r.*, t_ambient, rh_ambient, p_pa, ghi, wind_speed, t_soil
FROM ${clean_readings} r
LEFT JOIN ${weather_minute_forcing} w
    ON w.plant_id = r.plant_id AND w.datetime = date_trunc('minute', r.datetime)
