SELECT plant_id, fruit_type, door, date_trunc('hour', minute_ts) AS hour_ts,
    count(*) AS open_minutes,
    sum(60 * kg_s) AS air_kg, sum(60 * kg_s * 1.006 * (source - t_room) / 3600) AS heat_kwh
FROM ${door_minute_flows}
WHERE kg_s IS NOT NULL
GROUP BY ALL
