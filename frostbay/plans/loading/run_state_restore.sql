WITH states AS (
    FROM ${restored_states}
    SEMI JOIN (
        SELECT plant_id, fruit_type FROM run_state UNION SELECT plant_id, fruit_type FROM mass_delta
    ) USING (plant_id, fruit_type)
), places AS (
    SELECT *, unnest(generate_series(least(len(queue), 1), len(queue)))::INT AS queue_pos
    FROM states
)
SELECT plant_id, fruit_type, queue_pos, save_id, next_start, next_batch_id, unnest(queue[queue_pos])
FROM places
