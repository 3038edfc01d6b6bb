-- The readings with NaN as null.
SELECT plant_id, fruit_type, datetime,
    nullif(COLUMNS(* EXCLUDE (plant_id, fruit_type, datetime, cooling_call, humidifier_call)),
        'NaN'),
    cooling_call, humidifier_call
FROM telemetry_ext
