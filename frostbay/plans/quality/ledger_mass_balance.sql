WITH entries AS (
    SELECT plant_id, fruit_type, event_type, mass_kg, NULL AS held_kg FROM ${clean_events}
    UNION ALL
    SELECT plant_id, fruit_type, NULL, NULL, list_sum([b.mass_kg_remaining FOR b IN queue])
    FROM ${restored_states} SEMI JOIN run_state USING (plant_id, fruit_type)
)
SELECT plant_id, fruit_type,
    coalesce(sum(mass_kg) FILTER (event_type = 'arrival'), 0) AS arrived_kg,
    coalesce(sum(mass_kg) FILTER (event_type = 'dispatch'), 0) AS dispatched_kg,
    coalesce(sum(mass_kg) FILTER (event_type = 'dispatch_eod'), 0) AS cleared_kg,
    coalesce(sum(mass_kg) FILTER (event_type NOT IN ('arrival', 'dispatch', 'dispatch_eod')), 0)
        AS other_kg,
    coalesce(sum(held_kg), 0) AS open_kg,
    arrived_kg - dispatched_kg - cleared_kg - open_kg AS imbalance_kg,
    abs(imbalance_kg) <= 0.001 AS is_balanced
FROM entries
GROUP BY plant_id, fruit_type
