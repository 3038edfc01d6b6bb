WITH moves AS MATERIALIZED ${stock_movements}, episodes AS MATERIALIZED ${temperature_excursions},
traced AS (
    SELECT *, (
        SELECT max(a.event_ts) FROM moves a
        WHERE a.plant_id = m.plant_id AND a.fruit_type = m.fruit_type AND a.batch_id = m.batch_id
            AND a.event_type = 'arrival' AND a.event_ts <= m.event_ts) AS arrival_ts
    FROM moves m WHERE event_type != 'arrival'
), exposed AS (
    SELECT *, if(arrival_ts IS NULL, NULL, (
        SELECT coalesce(sum(epoch(least(end_ts, event_ts) - greatest(start_ts, arrival_ts))), 0)
        FROM episodes e
        WHERE e.plant_id = t.plant_id AND e.fruit_type = t.fruit_type
            AND start_ts < event_ts AND arrival_ts < end_ts) / 60) AS warm_minutes
    FROM traced t
)
SELECT plant_id, fruit_type, event_ts AS shipped_ts, count(DISTINCT batch_id) AS batches,
    sum(mass_kg) AS mass_kg,
    coalesce(sum(mass_kg) FILTER (arrival_ts IS NULL), 0) AS untraced_kg,
    coalesce(sum(mass_kg) FILTER (warm_minutes > 0), 0) AS exposed_kg,
    min(arrival_ts) AS oldest_arrival_ts, max(warm_minutes) AS max_warm_minutes,
    coalesce(array_to_string(list_sort(list(DISTINCT batch_id) FILTER (warm_minutes > 0)), ','), '')
        AS exposed_batch_ids
FROM exposed
GROUP BY plant_id, fruit_type, event_ts
