WITH fetched AS (
    SELECT hours.* EXCLUDE (hour_index, soil_filled)
    FROM ${weather_payload_ingest} hours JOIN weather_payloads USING (payload_id, plant_id)
    QUALIFY row_number() OVER (PARTITION BY plant_id, datetime
        ORDER BY fetched_at DESC, payload_id DESC, hour_index DESC) = 1
), history AS ${merged_weather}
SELECT *, NULL::BIGINT AS payload_id, 'kept' AS outcome
FROM history ANTI JOIN fetched USING (plant_id, datetime)
UNION ALL BY NAME
SELECT fetched.*, if(history.datetime IS NULL, 'added', 'replaced') AS outcome
FROM fetched LEFT JOIN history USING (plant_id, datetime)
