-- What `run_state_save` returns apart from the JSON text, whose layout is free.
SELECT plant_id, fruit_type,
    coalesce(date_trunc('month', ts) + INTERVAL 1 MONTH, next_start) AS next_start,
    next_batch_id, open_batches, open_mass_kg,
    coalesce(array_to_string([b.batch_id FOR b IN queue], ','), '') AS open_batch_ids
FROM ${single_run_steps}
QUALIFY row_number() OVER (PARTITION BY plant_id, fruit_type ORDER BY step DESC) = 1
