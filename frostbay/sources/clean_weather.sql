-- The hourly weather with NaN as null.
SELECT plant_id, datetime, nullif(COLUMNS(* EXCLUDE (plant_id, datetime)), 'NaN')
FROM satellite_ext
