WITH labelled AS (
    SELECT *, 1 AS series, t_room > setpoint + 1 AS label
    FROM ${instants} JOIN fruit_config USING (fruit_type)
    WHERE t_room IS NOT NULL
)
SELECT plant_id, fruit_type, min(datetime) AS start_ts, max(datetime) AS end_ts,
    count(*) AS instants,
    max(t_room) AS peak_t_room, sum((t_room - setpoint) / 6) AS degree_minutes
FROM ${labelled_runs}
WHERE label
GROUP BY plant_id, fruit_type, run
HAVING end_ts - start_ts >= INTERVAL 300 SECOND
