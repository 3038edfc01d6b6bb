-- Each room's minutes with readings: their means, weather, stock, respiration and air exchange.
WITH means AS (
    SELECT plant_id, fruit_type, date_trunc('minute', datetime) AS minute_ts,
        avg(COLUMNS(* EXCLUDE (plant_id, fruit_type, datetime))),
        avg(if(cooling_call = 1, 1006 * m_dot_evap_air_kg_s * (t_evap_in_air - t_evap_out_air), 0))
            AS removed_w,
        avg(if(cooling_call = 1, m_dot_evap_air_kg_s, 0)) AS coil_kg_s,
        avg(second(datetime)) AS clock_s
    FROM ${readings_with_weather} GROUP BY ALL
), flows AS MATERIALIZED ${door_minute_flows},
pulp AS (
    SELECT m.*, greatest(level_kg, 0) AS stock
    FROM means m ASOF LEFT JOIN ${inventory_level_series} l
        ON l.plant_id = m.plant_id AND l.fruit_type = m.fruit_type
        AND minute_ts >= event_ts
)
SELECT m.*, cp_fruit, k_p, date_trunc('hour', minute_ts) AS hour_ts,
    10 + 0.2 * t_ambient AS t_hall,
    rh_room * 610.78 * exp(17.27 * m.t_room / nullif(m.t_room + 237.3, 0)) AS room_vapour,
    0.622 * room_vapour / nullif(p_pa - room_vapour, 0) AS humidity_ratio,
    greatest(1800 - stock / 250, 90) AS free_m3,
    free_m3 * p_pa * 0.02897 / (8.314 * (1 + 0.608 * humidity_ratio) * (m.t_room + 273.15))
        AS air_kg,
    if(outer_door.door IS NULL OR hall_door.door IS NULL, 1, 1.15)::DOUBLE AS cross_flow,
    air_kg * 2 / 86400 AS leak_kg_s,
    if(outer_door.door IS NULL, 0, outer_door.kg_s) AS ext_kg_s,
    if(hall_door.door IS NULL, 0, hall_door.kg_s) AS int_kg_s
FROM ${respiration_rates} m
LEFT JOIN fruit_config USING (fruit_type)
LEFT JOIN (FROM flows WHERE door = 'ext') outer_door USING (plant_id, fruit_type, minute_ts)
LEFT JOIN (FROM flows WHERE door = 'int') hall_door USING (plant_id, fruit_type, minute_ts)
