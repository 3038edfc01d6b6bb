WITH moves AS MATERIALIZED ${stock_movements},
newest AS (
    SELECT plant_id, fruit_type, batch_id, event_ts AS arrival_ts, mass_kg AS initial_kg
    FROM moves WHERE event_type = 'arrival'
    QUALIFY row_number() OVER (
        PARTITION BY plant_id, fruit_type, batch_id ORDER BY event_ts DESC, mass_kg DESC) = 1
), still_open AS (
    SELECT plant_id, fruit_type, batch_id, arrival_ts,
        initial_kg - sum(if(event_type = 'dispatch', mass_kg, 0)) AS left_kg
    FROM newest JOIN moves USING (plant_id, fruit_type, batch_id)
    WHERE event_ts >= arrival_ts
    GROUP BY plant_id, fruit_type, batch_id, arrival_ts, initial_kg
    HAVING left_kg > 1e-9 AND NOT bool_or(event_type = 'dispatch_eod')
), queues AS (
    SELECT plant_id, fruit_type, list(batch_id ORDER BY arrival_ts, batch_id) AS ids,
        sum(left_kg) AS kg
    FROM still_open GROUP BY ALL
), rooms AS (
    SELECT plant_id, fruit_type, max(event_ts) AS last_ts, max(batch_id) + 1 AS next_id
    FROM moves GROUP BY ALL
)
SELECT plant_id, fruit_type, date_trunc('month', last_ts) + INTERVAL 1 MONTH AS next_start,
    next_id AS next_batch_id, coalesce(len(ids), 0) AS open_batches,
    coalesce(kg, 0) AS open_mass_kg,
    coalesce(array_to_string(ids, ','), '') AS open_batch_ids,
    CASE WHEN own.save_id IS NULL THEN 'missing'
        WHEN own.next_start <= last_ts THEN 'behind'
        WHEN own.next_batch_id < next_id
            OR list_sort([b.batch_id FOR b IN own.queue]) != list_sort(coalesce(ids, []))
            THEN 'differs'
        ELSE 'agrees' END AS finding
FROM rooms
LEFT JOIN queues USING (plant_id, fruit_type)
LEFT JOIN ${restored_states} own USING (plant_id, fruit_type)
