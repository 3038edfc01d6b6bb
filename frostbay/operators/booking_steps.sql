-- A queue walked one weighing at a time. The enclosing query defines `periods`: restored states
-- with a `period_end` and a `run_unit` of 'day', 'month' or 'millennium' (a single run).
-- Step 0 is the opening state. `handled` is the queue before closed batches leave it.
WITH RECURSIVE due AS (
    SELECT DISTINCT plant_id, fruit_type, seq, ts, quality_grade,
        coalesce(nullif(delta_kg, 'NaN'), 0) AS delta_kg,
        nullif(tunnel_exit_temp_c, 'NaN') AS tunnel_exit_temp_c,
        date_trunc(run_unit, ts) AS run
    FROM mass_delta JOIN periods USING (plant_id, fruit_type)
    WHERE next_start <= ts AND ts < period_end
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER room AS step,
        (lead(ts::DATE) OVER room > ts::DATE AND lead(run) OVER room = run) IS TRUE AS clears
    FROM due
    WINDOW room AS (PARTITION BY plant_id, fruit_type ORDER BY ts, seq)
), walk AS (
    SELECT plant_id, fruit_type, 0::BIGINT AS step, NULL::BIGINT AS seq, NULL::TIMESTAMP AS ts,
        false AS arrives, false AS clears, next_batch_id,
        list_transform(queue, lambda b: {batch: b, taken: 0::DOUBLE}) AS handled, queue
    FROM periods
    UNION ALL
    SELECT plant_id, fruit_type, step, seq, ts, delta_kg > 0, clears, next_batch_id, handled,
        [h.batch FOR h IN handled
            IF NOT clears AND (h.taken = 0 OR h.batch.mass_kg_remaining > 1e-9)]
    FROM (
        SELECT *, list_transform(waiting, lambda b, i: {
            batch: struct_update(b,
                mass_kg_remaining := b.mass_kg_remaining - takes[i],
                first_dispatch_ts := coalesce(b.first_dispatch_ts, if(takes[i] > 0, ts, NULL))),
            taken: takes[i]}) AS handled
        FROM (
            SELECT *, list_transform(
                list_transform(masses,
                    lambda kg, i: -delta_kg - coalesce(list_sum(masses[:i - 1]), 0)),
                lambda wanted, i: if(wanted > 1e-9, least(wanted, masses[i]), 0)) AS takes
            FROM (
                SELECT *, [b.mass_kg_remaining FOR b IN waiting] AS masses
                FROM (
                    SELECT n.*, w.next_batch_id + (n.delta_kg > 0)::INT AS next_batch_id,
                        if(n.delta_kg > 0, list_append(w.queue, {
                            batch_id: w.next_batch_id, arrival_ts: n.ts,
                            mass_kg_initial: n.delta_kg, mass_kg_remaining: n.delta_kg,
                            tunnel_exit_temp_c: n.tunnel_exit_temp_c,
                            quality_grade: n.quality_grade,
                            first_dispatch_ts: NULL::TIMESTAMP}), w.queue) AS waiting
                    FROM walk w JOIN numbered n
                        ON n.plant_id = w.plant_id AND n.fruit_type = w.fruit_type
                        AND n.step = w.step + 1))))
)
SELECT *,
    (arrives::INT + len([h FOR h IN handled IF h.taken > 0])
        + len([h FOR h IN handled IF clears AND (h.taken = 0 OR h.batch.mass_kg_remaining > 1e-9)])
    ) AS event_rows,
    len(handled) - len(queue) AS batch_rows,
    len(queue) AS open_batches,
    coalesce(list_sum([b.mass_kg_remaining FOR b IN queue]), 0) AS open_mass_kg
FROM walk
