WITH documents AS MATERIALIZED (
    SELECT payload_id, plant_id, payload FROM weather_payloads WHERE json_valid(payload)
), arrays AS (
    SELECT payload_id, plant_id,
        [if(regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d'), try_strptime(t, '%Y-%m-%dT%H:%M'),
            NULL)
            FOR t IN json_extract_string(payload, '$.hourly.time[*]')] AS times,
        [json_extract(payload, '$.hourly.temperature_2m[*]'),
            json_extract(payload, '$.hourly.relative_humidity_2m[*]'),
            json_extract(payload, '$.hourly.wind_speed_10m[*]'),
            json_extract(payload, '$.hourly.shortwave_radiation[*]'),
            json_extract(payload, '$.hourly.dewpoint_2m[*]'),
            json_extract(payload, '$.hourly.surface_pressure[*]'),
            json_extract(payload, '$.hourly.soil_temperature_54cm[*]')] AS series
    FROM documents
), positions AS MATERIALIZED (
    SELECT *, unnest(generate_series(1, len(times))) AS i
    FROM arrays
    WHERE list_count(times) = len(times) AND list_min(times) >= DATE '2021-03-23'
        AND list_bool_and([len(s) = len(times) FOR s IN series])
        AND list_bool_and([json_type(v) IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
            FOR v IN flatten(series)])
), hours AS (
    SELECT *, [try_cast(s[i] AS DOUBLE) FOR s IN series] AS v FROM positions
)
SELECT payload_id, (i - 1)::INT AS hour_index, plant_id, times[i] AS datetime, v[1] AS t2m,
    v[2] AS rh2m, v[3] AS ws10m, v[4] AS allsky_sfc_sw_dwn, v[5] AS t2mdew, v[6] / 10 AS ps,
    coalesce(v[7], t_soil, 27) AS tsoil_54cm, v[7] IS NULL AS soil_filled
FROM hours LEFT JOIN soil_defaults ON soil_year = year(times[1])
