WITH humid AS (
    -- Grams of water per kg of air: in the room, outdoors, in the hall, and leaving the coil.
    SELECT *, [622 * vapour / (p_pa - vapour) FOR vapour IN [
        air[2] * 610.78 * exp(17.27 * air[1] / nullif(air[1] + 237.3, 0)) FOR air IN [
            [t_room, rh_room], [t_ambient, rh_ambient], [t_hall, 0.65],
                [t_evap_out_air, rh_evap_out]]]
        ] AS water
    FROM ${room_minutes}
), terms AS (
    SELECT plant_id, fruit_type, hour_ts, minute_ts, clock_s, stock,
        air_kg AS capacity, water[1] AS level,
        610.78 * (exp(17.27 * t_pulp / nullif(t_pulp + 237.3, 0))
            - rh_room * exp(17.27 * t_room / nullif(t_room + 237.3, 0))) AS deficit,
        cross_flow * (ext_kg_s * (water[2] - level) + int_kg_s * (water[3] - level)) AS doors_g_s,
        leak_kg_s * (water[2] - level) AS leaks_g_s,
        if(stock > 0.001, 1000 * stock * if(k_p * deficit < 0, 0, k_p * deficit), 0) AS fruit_g_s,
        humidifier_call * 0.8 AS humidifier_g_s,
        coil_kg_s * (level - water[4]) AS coil_g_s
    FROM humid
), steps AS (
    SELECT plant_id, fruit_type, hour_ts, stock,
        (COLUMNS('_g_s$') + lead(COLUMNS('_g_s$')) OVER in_hour) / 2,
        (capacity + lead(capacity) OVER in_hour) * (lead(level) OVER in_hour - level) / 2
            / (60 + lead(clock_s) OVER in_hour - clock_s) AS stored_g_s,
        lead(minute_ts) OVER in_hour - minute_ts AS step
    FROM terms
    WINDOW in_hour AS (PARTITION BY plant_id, fruit_type, hour_ts ORDER BY minute_ts)
)
SELECT plant_id, fruit_type, hour_ts, count(*) AS minutes, count(unexplained_g_s) AS steps,
    avg(stock) AS stock_kg, avg(COLUMNS('_g_s$')) FILTER (unexplained_g_s IS NOT NULL)
FROM (
    SELECT *, if(step = INTERVAL 1 MINUTE,
        stored_g_s + coil_g_s - doors_g_s - leaks_g_s - fruit_g_s - humidifier_g_s,
        NULL) AS unexplained_g_s
    FROM steps)
GROUP BY plant_id, fruit_type, hour_ts
