-- The booking steps and built readings within the `periods` that the enclosing query defines.
SELECT *, 0 AS telemetry_rows FROM ${booking_steps}
UNION ALL BY NAME
SELECT plant_id, fruit_type, datetime AS ts, 1 AS telemetry_rows, 0 AS event_rows, 0 AS batch_rows
FROM ${telemetry_from_frames} JOIN periods USING (plant_id, fruit_type)
WHERE next_start <= datetime AND datetime < period_end
