-- One row per plant and time, with each column's mean.
SELECT plant_id, datetime, avg(COLUMNS(* EXCLUDE (plant_id, datetime)))
FROM ${clean_weather}
GROUP BY ALL
