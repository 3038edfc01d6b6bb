SELECT plant_id, fruit_type, date_trunc('hour', datetime) AS hour_ts,
    avg(330 * (t_ambient - t_room) / (1 / h + 1 / 0.225 + 1 / 8)) AS outer_walls_w,
    avg(300 * (t_ambient + 0.6 * ghi / h - t_room) / (1 / h + 1 / 0.225 + 1 / 6)) AS roof_w,
    avg(90 * (10 + 0.2 * t_ambient - t_room) / (1 / 8 + 1 / 0.225 + 1 / 8)) AS inner_wall_w,
    avg(300 * 0.75 * (t_soil - t_room)) AS floor_w,
    outer_walls_w + roof_w + inner_wall_w + floor_w AS total_w
FROM (SELECT *, 5.7 + 3.8 * wind_speed AS h FROM ${readings_with_weather})
GROUP BY plant_id, fruit_type, hour_ts
