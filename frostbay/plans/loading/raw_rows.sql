-- Every row of the four raw tables: its table, room and deciding time.
SELECT 'telemetry_ext' AS raw_table, plant_id, fruit_type, datetime AS ts FROM telemetry_ext
UNION ALL SELECT 'events_ext', plant_id, fruit_type, event_ts FROM events_ext
UNION ALL SELECT 'batches_ext', plant_id, fruit_type, arrival_ts FROM batches_ext
UNION ALL SELECT 'satellite_ext', plant_id, NULL, datetime FROM satellite_ext
