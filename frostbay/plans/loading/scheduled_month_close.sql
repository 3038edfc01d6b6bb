WITH closing AS (SELECT date_trunc('month', min(ts))::TIMESTAMP FROM mass_delta),
periods AS (
    SELECT * REPLACE (greatest(next_start, (FROM closing)) AS next_start),
        (FROM closing) + INTERVAL 1 MONTH AS period_end, 'month' AS run_unit
    FROM ${restored_states}
), landed AS (
    SELECT plant_id, ts, unnest(['telemetry', 'events', 'batches']) AS raw_table,
        unnest([telemetry_rows, event_rows, batch_rows]) AS row_count
    FROM ${period_activity}
    UNION ALL
    SELECT DISTINCT plant_id, datetime, 'satellite', 1
    FROM ${weather_payload_ingest}
    WHERE date_trunc('month', datetime) = (FROM closing)
)
SELECT raw_table, plant_id, (FROM closing)::DATE AS month, sum(row_count)::BIGINT AS row_count,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM landed
WHERE row_count > 0
GROUP BY raw_table, plant_id
