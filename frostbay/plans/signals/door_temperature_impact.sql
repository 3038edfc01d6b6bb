SELECT opening_id, o.plant_id, o.fruit_type, door, opened_ts,
    arg_max(t_room, datetime) FILTER (datetime <= opened_ts) AS t_before,
    count(*) FILTER (datetime > opened_ts) AS instants_after,
    max(t_room) FILTER (datetime > opened_ts) AS t_peak,
    first(datetime ORDER BY t_room DESC, datetime) FILTER (datetime > opened_ts) AS peak_ts,
    t_peak - t_before AS rise_c
FROM (SELECT DISTINCT * FROM door_openings) o
LEFT JOIN (FROM ${instants} WHERE t_room IS NOT NULL) i
    ON i.plant_id = o.plant_id AND i.fruit_type = o.fruit_type
    AND datetime BETWEEN opened_ts - INTERVAL 300 SECOND AND opened_ts + INTERVAL 900 SECOND
GROUP BY opening_id, o.plant_id, o.fruit_type, door, opened_ts
