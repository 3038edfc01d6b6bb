WITH cells AS (
    SELECT 'telemetry_ext' AS raw_table, column_name, plant_id, datetime, value
    FROM telemetry_ext UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        t_room, t_pulp, rh_room, co2_ppm, o2_pct, w_compressor_kw, t_evap_in_air, t_evap_out_air,
        rh_evap_out, m_dot_evap_air_kg_s))
    UNION ALL
    SELECT 'satellite_ext', column_name, plant_id, datetime, value
    FROM satellite_ext UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        t2m, rh2m, ws10m, allsky_sfc_sw_dwn, t2mdew, ps, tsoil_54cm))
)
SELECT raw_table, column_name, plant_id, date_trunc('month', datetime)::DATE AS month,
    count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (isnan(value)) AS nan_count, (null_count + nan_count)
        / row_count AS missing_share
FROM cells
GROUP BY raw_table, column_name, plant_id, month
