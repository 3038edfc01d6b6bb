SELECT plant_id, fruit_type, datetime, rh_room, if(cooling_call = 1, 0.01, 0.02)::DOUBLE AS band,
    humidifier_call::INT AS humidifier_call,
    coalesce(last_value(
        CASE WHEN rh_room < target_rh - band * 0.33 THEN 1
            WHEN rh_room > target_rh + band THEN 0 END
        IGNORE NULLS
    ) OVER (PARTITION BY plant_id, fruit_type ORDER BY datetime), 0) AS replayed_call,
    replayed_call = humidifier_call AS agrees
FROM ${instants} JOIN fruit_config USING (fruit_type)
