WITH periods AS (
    SELECT *, date_trunc('month', next_start) + INTERVAL 1 MONTH AS period_end, 'month' AS run_unit
    FROM ${restored_states}
)
SELECT plant_id, fruit_type, periods.next_start AS period_start,
    sum(telemetry_rows)::BIGINT AS telemetry_rows,
    sum(event_rows)::BIGINT AS event_rows,
    sum(batch_rows)::BIGINT AS batch_rows,
    period_end AS next_start,
    arg_max(a.next_batch_id, step) AS next_batch_id,
    arg_max(open_batches, step) AS open_batches,
    arg_max(open_mass_kg, step) AS open_mass_kg
FROM ${period_activity} a JOIN periods USING (plant_id, fruit_type)
GROUP BY ALL
