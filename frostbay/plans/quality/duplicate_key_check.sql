WITH keyed AS (
    SELECT 'telemetry_ext' AS raw_table, plant_id, fruit_type, datetime, NULL::BIGINT AS batch_id,
        count(*) AS row_count, count(DISTINCT t) AS versions
    FROM ${clean_readings} t GROUP BY ALL
    UNION ALL
    SELECT 'batches_ext', plant_id, fruit_type, NULL, batch_id, count(*), count(DISTINCT t)
    FROM ${clean_batches} t GROUP BY ALL
    UNION ALL
    SELECT 'satellite_ext', plant_id, NULL, datetime, NULL, count(*), count(DISTINCT t)
    FROM ${clean_weather} t GROUP BY ALL
)
SELECT *, versions > 1 AS is_conflict FROM keyed WHERE row_count > 1
