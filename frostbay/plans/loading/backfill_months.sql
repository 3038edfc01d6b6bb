WITH periods AS (
    SELECT *, TIMESTAMP 'infinity' AS period_end, 'month' AS run_unit FROM ${restored_states}
)
SELECT plant_id, fruit_type, run AS month, telemetry_rows, event_rows, batch_rows, cleared_kg,
    next_batch_id, open_batches, open_mass_kg
FROM ${run_summaries}
