WITH periods AS (
    SELECT *, TIMESTAMP 'infinity' AS period_end, 'day' AS run_unit FROM ${restored_states}
)
SELECT plant_id, fruit_type, run AS date, telemetry_rows, event_rows, batch_rows, dispatched_kg,
    next_batch_id, open_batches, open_mass_kg, head_batch_id
FROM ${run_summaries}
