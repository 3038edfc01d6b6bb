-- The booking steps when one run books everything from each room's state on.
WITH periods AS (
    SELECT *, TIMESTAMP 'infinity' AS period_end, 'millennium' AS run_unit
    FROM ${restored_states}
    SEMI JOIN (
        SELECT plant_id, fruit_type FROM run_state UNION SELECT plant_id, fruit_type FROM mass_delta
    ) USING (plant_id, fruit_type)
)
SELECT steps.*, save_id, next_start
FROM ${booking_steps} steps JOIN periods USING (plant_id, fruit_type)
