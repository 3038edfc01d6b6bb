-- Each open minute of each door: the kg/s of air it admits, and that air's temperature.
WITH rooms AS (
    SELECT plant_id, fruit_type, date_trunc('minute', datetime) AS minute_ts, t_ambient, p_pa,
        wind_speed, avg(t_room) AS t_room
    FROM ${readings_with_weather} GROUP BY ALL
), doors AS (
    SELECT *, unnest([
        {door: 'ext', is_open: ext_open, area: 14.0, height: 4.0, k: 0.3, source: t_ambient,
            wind: 0.15 * 14 * wind_speed},
        {door: 'int', is_open: int_open, area: 10.5, height: 3.5, k: 0.2,
            source: 10 + 0.2 * t_ambient, wind: 0 * wind_speed}], recursive := true)
    FROM ${door_open_minutes} JOIN rooms USING (plant_id, fruit_type, minute_ts)
)
SELECT plant_id, fruit_type, minute_ts, door, source, t_room,
    p_pa * 0.02897 / (8.314 * (t_room + 273.15)) AS inside,
    p_pa * 0.02897 / (8.314 * (source + 273.15)) AS outside,
    if(inside < outside, inside / outside, outside / inside) AS r,
    0.221 * area * sqrt(9.81 * height * (1 - r)) * pow(2 / (1 + pow(r, -1 / 3)), 1.5) AS buoyancy,
    k * outside * sqrt(buoyancy * buoyancy + wind * wind) AS kg_s
FROM doors
WHERE is_open
