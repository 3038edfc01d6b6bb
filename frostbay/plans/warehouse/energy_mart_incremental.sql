WITH before AS MATERIALIZED ${mart_energy_overview},
readings AS MATERIALIZED (FROM ${stored_and_delivered_readings} WHERE origin <> 'removed'),
touched AS (
    SELECT DISTINCT plant_id, fruit_type, datetime::DATE AS date
    FROM readings WHERE origin = 'delivered'
)
SELECT days.*,
    CASE WHEN touched.date IS NULL THEN 'kept' WHEN before.date IS NULL THEN 'added'
        ELSE 'refreshed' END AS outcome
FROM ${energy_days} days
LEFT JOIN touched USING (plant_id, fruit_type, date)
LEFT JOIN before USING (plant_id, fruit_type, date)
