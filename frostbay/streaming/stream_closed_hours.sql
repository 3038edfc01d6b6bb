-- What the stream has published once all readings have come in a single delivery.
WITH times AS (
    SELECT DISTINCT plant_id, fruit_type, datetime FROM telemetry_ext
    WHERE datetime <= make_timestamp(epoch_us(now())) + INTERVAL 1 DAY
), borne_out AS (
    SELECT * FROM times
    QUALIFY datetime <= lag(datetime) OVER (PARTITION BY plant_id, fruit_type ORDER BY datetime)
        + INTERVAL 1 DAY
)
SELECT hours.*
FROM ${stream_telemetry_hourly} hours
JOIN (SELECT plant_id, fruit_type, max(datetime) AS clock FROM borne_out GROUP BY ALL)
    USING (plant_id, fruit_type)
WHERE date + INTERVAL 1 HOUR <= clock - INTERVAL 15 MINUTE
