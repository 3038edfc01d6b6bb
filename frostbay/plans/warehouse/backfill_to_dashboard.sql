WITH lake AS MATERIALIZED ${backfilled_lake}
SELECT * FROM (
    WITH telemetry_ext AS (
        SELECT plant_id, fruit_type, datetime, t_room, t_pulp, rh_room, co2_ppm, o2_pct,
            w_compressor_kw, t_evap_in_air, t_evap_out_air, m_dot_evap_air_kg_s, cooling_call,
            humidifier_call
        FROM lake WHERE raw_table = 'telemetry_ext'
    ), batches_ext AS (FROM lake WHERE raw_table = 'batches_ext')
    SELECT 'dashboard_daily_energy' AS chart, fruit_type, date AS period,
        NULL::VARCHAR AS quality_grade, plants AS item_count, compressor_energy_kwh AS value
    FROM ${dashboard_daily_energy}
    UNION ALL
    SELECT 'dashboard_daily_cop', fruit_type, date, NULL, plants, mean_sensible_cop
    FROM ${dashboard_daily_cop}
    UNION ALL
    SELECT 'dashboard_monthly_throughput', fruit_type, month, NULL, batch_count, throughput_kg
    FROM ${dashboard_monthly_throughput}
    UNION ALL
    SELECT 'dashboard_grade_share', fruit_type, NULL, quality_grade, batch_count, share
    FROM ${dashboard_grade_share})
