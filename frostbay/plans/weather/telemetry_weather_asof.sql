SELECT r.plant_id, fruit_type, r.datetime, t_room, w.datetime AS weather_ts, t2m AS t_ambient,
    date_sub('second', w.datetime, r.datetime) AS age_seconds
FROM ${clean_readings} r
ASOF LEFT JOIN (FROM ${merged_weather} WHERE t2m IS NOT NULL) w
    ON w.plant_id = r.plant_id AND r.datetime >= w.datetime
