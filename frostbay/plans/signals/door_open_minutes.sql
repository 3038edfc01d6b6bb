WITH covered AS (
    SELECT plant_id, fruit_type, door, date_trunc('minute', opened_ts) + to_minutes(unnest(range(
        greatest(round_even(nullif(duration_min, 'NaN'), 0), 1)::BIGINT))) AS minute_ts
    FROM door_openings
    WHERE door IN ('ext', 'int')
)
SELECT plant_id, fruit_type, minute_ts, bool_or(door = 'ext') AS ext_open,
    bool_or(door = 'int') AS int_open
FROM covered
GROUP BY ALL
