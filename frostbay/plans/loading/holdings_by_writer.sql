-- The rows of a filled lake by their writer, once the enclosing query's `periods` are loaded.
WITH steps AS MATERIALIZED ${booking_steps},
new_readings AS MATERIALIZED (
    SELECT built.* FROM ${telemetry_from_frames} built JOIN periods USING (plant_id, fruit_type)
    WHERE next_start <= datetime AND datetime < period_end
), new_batches AS MATERIALIZED ${batches_of_steps},
placed (raw_table, plant_id, fruit_type, ts, control, loaded_at, is_displaced) AS (
    SELECT 'telemetry_ext', plant_id, fruit_type, datetime, w_compressor_kw, datetime, false
    FROM new_readings
    UNION ALL
    SELECT 'telemetry_ext', plant_id, fruit_type, datetime, w_compressor_kw, NULL,
        (plant_id, fruit_type, datetime) IN (SELECT plant_id, fruit_type, datetime FROM new_readings)
    FROM telemetry_ext
    UNION ALL
    SELECT 'events_ext', plant_id, fruit_type, event_ts, mass_kg, event_ts, false
    FROM ${events_of_steps}
    UNION ALL
    SELECT 'events_ext', plant_id, fruit_type, event_ts, mass_kg, NULL, false FROM events_ext
    UNION ALL
    SELECT 'batches_ext', plant_id, fruit_type, arrival_ts, mass_kg_initial, final_dispatch_ts, false
    FROM new_batches
    UNION ALL
    SELECT 'batches_ext', plant_id, fruit_type, arrival_ts, mass_kg_initial, NULL,
        (plant_id, fruit_type, batch_id, arrival_ts)
            IN (SELECT plant_id, fruit_type, batch_id, arrival_ts FROM new_batches)
    FROM batches_ext
)
SELECT raw_table, plant_id, fruit_type, date_trunc('month', ts)::DATE AS month,
    'load ' || strftime(loaded_at, '%Y-%m-01') AS written_by,
    count(*) FILTER (NOT is_displaced) AS row_count,
    count(*) FILTER (is_displaced) AS displaced_rows,
    sum(control) FILTER (NOT is_displaced AND NOT isnan(control)) AS control_total
FROM placed
GROUP BY ALL
