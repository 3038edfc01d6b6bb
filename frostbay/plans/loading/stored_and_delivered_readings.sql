-- Recorded and newly built readings; `origin` is 'kept', 'removed' or 'delivered'.
WITH delivery AS MATERIALIZED ${telemetry_from_frames}
SELECT stored.*, if(delivery.datetime IS NULL, 'kept', 'removed') AS origin
FROM ${clean_readings} stored LEFT JOIN delivery USING (plant_id, fruit_type, datetime)
UNION ALL BY NAME
SELECT *, 'delivered' AS origin FROM delivery
