WITH recorded AS (
    SELECT plant_id, fruit_type, date_trunc('hour', datetime) AS hour_ts, count(*) AS row_count,
        count(DISTINCT time_bucket(INTERVAL 10 SECOND, datetime)) AS slots
    FROM telemetry_ext GROUP BY ALL
), hours AS (
    SELECT plant_id, fruit_type,
        unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM recorded GROUP BY plant_id, fruit_type, recorded.hour_ts::DATE
)
SELECT hours.*, coalesce(row_count, 0) AS readings, coalesce(slots, 0) AS filled_slots,
    360 - filled_slots AS missing_slots, readings - filled_slots AS surplus_rows,
    missing_slots = 0 AND surplus_rows = 0 AS is_complete
FROM hours LEFT JOIN recorded USING (plant_id, fruit_type, hour_ts)
