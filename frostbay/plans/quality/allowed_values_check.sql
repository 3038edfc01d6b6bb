WITH grades AS (
    SELECT 'events_ext' AS raw_table, plant_id, quality_grade FROM events_ext
    UNION ALL SELECT 'batches_ext', plant_id, quality_grade FROM batches_ext
), offences(raw_table, rule_name, plant_id, bad_value) AS (
    SELECT 'events_ext', 'event_type', plant_id, event_type FROM events_ext
    WHERE (event_type IN ('arrival', 'dispatch', 'dispatch_eod')) IS NOT TRUE
    UNION ALL
    SELECT raw_table, 'quality_grade', plant_id, quality_grade FROM grades
    WHERE (quality_grade IN ('A', 'B', 'C')) IS NOT TRUE
    UNION ALL
    SELECT raw_table, 'fruit_config', plant_id, fruit_type FROM ${raw_rows}
    WHERE raw_table <> 'satellite_ext' AND fruit_type NOT IN (SELECT fruit_type FROM fruit_config)
    UNION ALL
    SELECT raw_table, 'respiration', plant_id, fruit_type FROM ${raw_rows}
    WHERE raw_table <> 'satellite_ext' AND fruit_type NOT IN (SELECT fruit FROM respiration)
)
SELECT *, count(*) AS row_count FROM offences GROUP BY ALL
