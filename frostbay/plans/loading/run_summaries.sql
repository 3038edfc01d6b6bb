-- What landed per room and run of the enclosing query's `periods`, and the state after it.
WITH activity AS MATERIALIZED (
    SELECT a.*, date_trunc(run_unit, ts)::DATE AS run
    FROM ${period_activity} a JOIN periods USING (plant_id, fruit_type)
), runs AS (
    SELECT plant_id, fruit_type, run,
        sum(COLUMNS(['telemetry_rows', 'event_rows', 'batch_rows']))::BIGINT,
        coalesce(sum(list_sum([h.batch.mass_kg_remaining FOR h IN handled IF clears])),
            0) AS cleared_kg,
        coalesce(sum(list_sum([h.taken FOR h IN handled])), 0) AS dispatched_kg
    FROM activity WHERE run IS NOT NULL
    GROUP BY plant_id, fruit_type, run
)
SELECT runs.*, next_batch_id, open_batches, open_mass_kg, queue[1].batch_id AS head_batch_id
FROM runs JOIN activity a USING (plant_id, fruit_type)
WHERE a.step = 0 OR (a.step > 0 AND a.run <= runs.run)
QUALIFY row_number() OVER (PARTITION BY plant_id, fruit_type, runs.run ORDER BY step DESC) = 1
