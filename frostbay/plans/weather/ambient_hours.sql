-- The mean outdoor temperature per plant and clock hour.
SELECT plant_id, date_trunc('hour', datetime) AS hour_ts, avg(t2m) AS t_ambient
FROM ${clean_weather}
GROUP BY ALL
