WITH periods AS (
    SELECT *, next_start::DATE + INTERVAL 1 DAY AS period_end, 'day' AS run_unit
    FROM ${restored_states}
)
SELECT plant_id, fruit_type, next_start::DATE AS date,
    sum(telemetry_rows)::BIGINT AS telemetry_rows,
    sum(event_rows)::BIGINT AS event_rows,
    sum(batch_rows)::BIGINT AS batch_rows,
    coalesce(sum(list_sum([h.taken FOR h IN handled])), 0) AS dispatched_kg,
    arg_max(a.next_batch_id, step) AS next_batch_id,
    arg_max(open_batches, step) AS open_batches,
    arg_max(open_mass_kg, step) AS open_mass_kg,
    arg_max(a.queue, step)[1].batch_id AS head_batch_id
FROM ${period_activity} a JOIN periods USING (plant_id, fruit_type)
GROUP BY plant_id, fruit_type, next_start
