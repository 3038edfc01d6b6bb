WITH limits(column_name, low, high) AS (VALUES
    ('rh_room', 0, 1), ('rh_evap_out', 0, 1), ('co2_ppm', 0, NULL), ('o2_pct', 0, NULL),
    ('w_compressor_kw', 0, NULL), ('m_dot_evap_air_kg_s', 0.1, NULL)
), cells AS (
    UNPIVOT ${clean_readings}
    ON rh_room, rh_evap_out, co2_ppm, o2_pct, w_compressor_kw, m_dot_evap_air_kg_s
    INTO NAME column_name VALUE raw_value
)
SELECT plant_id, fruit_type, datetime, column_name, raw_value,
    if(raw_value < low, low, high)::DOUBLE AS clamped_value
FROM cells JOIN limits USING (column_name)
WHERE raw_value < low OR raw_value > high
