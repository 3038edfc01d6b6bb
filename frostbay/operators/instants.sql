-- One row per room and time, with each column's highest known value.
SELECT plant_id, fruit_type, datetime, max(COLUMNS(* EXCLUDE (plant_id, fruit_type, datetime)))
FROM ${clean_readings}
GROUP BY ALL
