WITH newest AS (
    SELECT * FROM sensor_frames
    WHERE len(COLUMNS(* EXCLUDE (frame_id, plant_id, fruit_type, minute_ts))) = 60
    QUALIFY frame_id = max(frame_id) OVER (PARTITION BY plant_id, fruit_type, minute_ts)
), expanded AS (
    SELECT plant_id, fruit_type, minute_ts + to_seconds(unnest(range(60))) AS datetime,
        unnest(COLUMNS(* EXCLUDE (frame_id, plant_id, fruit_type, minute_ts)))
    FROM newest
), known AS (
    SELECT plant_id, datetime,
        nullif(COLUMNS(* EXCLUDE (plant_id, fruit_type, datetime, cooling_call, humidifier_call)),
            'NaN'),
        cooling_call, humidifier_call, fruit_type
    FROM expanded
)
SELECT * REPLACE (
    if(rh_room < 0, 0, if(rh_room > 1, 1, rh_room)) AS rh_room,
    if(rh_evap_out < 0, 0, if(rh_evap_out > 1, 1, rh_evap_out)) AS rh_evap_out,
    if(co2_ppm < 0, 0, co2_ppm) AS co2_ppm,
    if(o2_pct < 0, 0, o2_pct) AS o2_pct,
    if(w_compressor_kw < 0, 0, w_compressor_kw) AS w_compressor_kw,
    if(m_dot_evap_air_kg_s < 0.1, 0.1, m_dot_evap_air_kg_s) AS m_dot_evap_air_kg_s)
FROM known
