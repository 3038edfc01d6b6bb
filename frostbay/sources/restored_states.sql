-- The state of every room that has a save, a weighing or a frame.
WITH documents AS MATERIALIZED (
    SELECT * FROM run_state
    WHERE json_valid(state_json)
        AND NOT regexp_matches(
            regexp_replace(state_json, '"(\\.|[^"\\])*"', '', 'g'), '(?i)nan|inf')
), newest AS (
    SELECT plant_id, fruit_type, save_id,
        try_cast(state_json ->> 'next_start' AS TIMESTAMP) AS next_start,
        try_cast(state_json ->> 'next_batch_id' AS BIGINT) AS next_batch_id,
        list_transform(json_extract(state_json, '$.active_batches[*]'), lambda b: {
            batch_id: (b ->> 'batch_id')::BIGINT,
            arrival_ts: try_cast(b ->> 'arrival_ts' AS TIMESTAMP),
            mass_kg_initial: (b ->> 'mass_kg_initial')::DOUBLE,
            mass_kg_remaining: (b ->> 'mass_kg_remaining')::DOUBLE,
            tunnel_exit_temp_c: nullif((b ->> 'tunnel_exit_temp_c')::DOUBLE, 'NaN'),
            quality_grade: b ->> 'quality_grade',
            first_dispatch_ts: try_cast(b ->> 'first_dispatch_ts' AS TIMESTAMP)}) AS queue
    FROM documents
    WHERE next_start IS NOT NULL
        AND json_type(state_json, 'next_batch_id') IN ('BIGINT', 'UBIGINT')
        AND json_type(state_json, 'active_batches') = 'ARRAY'
    QUALIFY row_number() OVER (
        PARTITION BY plant_id, fruit_type ORDER BY saved_at DESC, save_id DESC) = 1
), rooms AS (
    SELECT plant_id, fruit_type FROM run_state
    UNION SELECT plant_id, fruit_type FROM mass_delta
    UNION SELECT plant_id, fruit_type FROM sensor_frames
)
SELECT plant_id, fruit_type, save_id,
    coalesce(next_start, TIMESTAMP '2022-01-01') AS next_start,
    coalesce(next_batch_id, 1) AS next_batch_id,
    coalesce(queue, []) AS queue
FROM rooms LEFT JOIN newest USING (plant_id, fruit_type)
