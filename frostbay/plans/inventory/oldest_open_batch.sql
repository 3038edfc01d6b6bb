WITH moves AS ${stock_movements},
hours AS (SELECT DISTINCT plant_id, fruit_type, date_trunc('hour', event_ts) AS hour_ts FROM moves),
standing AS (
    SELECT plant_id, fruit_type, hour_ts, batch_id,
        max(event_ts) FILTER (event_type = 'arrival') AS arrival_ts, sum(change_kg) AS open_mass_kg
    FROM hours JOIN moves USING (plant_id, fruit_type)
    WHERE event_ts < hour_ts + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT *, epoch(hour_ts + INTERVAL 1 HOUR - arrival_ts) / 3600 AS age_hours,
    count(*) OVER (PARTITION BY plant_id, fruit_type, hour_ts) AS open_batches
FROM standing
WHERE arrival_ts IS NOT NULL AND open_mass_kg > 0.001
QUALIFY row_number()
    OVER (PARTITION BY plant_id, fruit_type, hour_ts ORDER BY arrival_ts, batch_id) = 1
