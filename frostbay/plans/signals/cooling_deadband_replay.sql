SELECT plant_id, fruit_type, datetime, t_room, cooling_call::INT AS cooling_call,
    coalesce(last_value(
        CASE WHEN t_room > setpoint + 0.5 THEN 1
            WHEN t_room < setpoint - 0.5 THEN 0 END IGNORE NULLS
    ) OVER (PARTITION BY plant_id, fruit_type ORDER BY datetime), 0) AS replayed_call,
    replayed_call = cooling_call AS agrees
FROM ${instants} JOIN fruit_config USING (fruit_type)
