WITH labelled AS (
    FROM ${instants} UNPIVOT INCLUDE NULLS (label FOR series IN (t_room, t_pulp, rh_room))
)
SELECT plant_id, fruit_type, series AS sensor, min(datetime) AS start_ts, max(datetime) AS end_ts,
    count(*) AS instants, max(label) AS stuck_value
FROM ${labelled_runs}
GROUP BY plant_id, fruit_type, series, run
HAVING count(label) >= 30
