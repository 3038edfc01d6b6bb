-- The rows of all raw tables but the weather, once the enclosing query's `periods` are loaded.
WITH steps AS MATERIALIZED ${booking_steps},
new_readings AS MATERIALIZED (
    SELECT built.* FROM ${telemetry_from_frames} built JOIN periods USING (plant_id, fruit_type)
    WHERE next_start <= datetime AND datetime < period_end
), new_batches AS MATERIALIZED ${batches_of_steps}
SELECT 'telemetry_ext' AS raw_table, * FROM (
    FROM telemetry_ext ANTI JOIN new_readings USING (plant_id, fruit_type, datetime)
    UNION ALL BY NAME FROM new_readings)
UNION ALL BY NAME
SELECT 'events_ext' AS raw_table, * FROM (FROM events_ext UNION ALL BY NAME FROM ${events_of_steps})
UNION ALL BY NAME
SELECT 'batches_ext' AS raw_table, * FROM (
    FROM batches_ext ANTI JOIN new_batches USING (plant_id, fruit_type, batch_id, arrival_ts)
    UNION ALL BY NAME FROM new_batches)
