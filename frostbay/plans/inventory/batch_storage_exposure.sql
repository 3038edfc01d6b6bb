WITH stays AS (
    SELECT plant_id, fruit_type, batch_id, arrival_ts, max(final_dispatch_ts) AS left_ts
    FROM batches_ext WHERE final_dispatch_ts IS NOT NULL GROUP BY ALL
)
SELECT s.*, count(datetime) AS instants, avg(t_room) AS avg_t_room, max(t_room) AS max_t_room,
    avg(rh_room) AS avg_rh_room,
    sum(if(t_room < setpoint, 0, t_room - setpoint) / 6) AS degree_minutes
FROM stays s
LEFT JOIN fruit_config f ON f.fruit_type = s.fruit_type
LEFT JOIN ${instants} i
    ON i.plant_id = s.plant_id AND i.fruit_type = s.fruit_type
    AND arrival_ts <= datetime AND datetime < left_ts
GROUP BY ALL
