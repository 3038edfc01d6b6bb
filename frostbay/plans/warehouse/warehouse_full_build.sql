WITH figures(model, layer, row_count, plant_count, control_total) AS (
    SELECT 'stg_telemetry', 'staging', count(*), count(DISTINCT plant_id),
        sum(w_compressor_kw) FROM ${stg_telemetry}
    UNION ALL
    SELECT 'stg_events', 'staging', count(*), count(DISTINCT plant_id),
        sum(mass_kg) FROM ${stg_events}
    UNION ALL
    SELECT 'stg_batches', 'staging', count(*), count(DISTINCT plant_id),
        sum(mass_kg_initial) FROM ${stg_batches}
    UNION ALL
    SELECT 'stg_satellite', 'staging', count(*), count(DISTINCT plant_id),
        sum(temp_2m) FROM ${stg_satellite}
    UNION ALL
    SELECT 'int_telemetry_hourly', 'intermediate', count(*), count(DISTINCT plant_id),
        sum(compressor_energy_kwh) FROM ${int_telemetry_hourly}
    UNION ALL
    SELECT 'int_evaporator_hourly', 'intermediate', count(*), count(DISTINCT plant_id),
        sum(q_sensible_kw) FROM ${int_evaporator_hourly}
    UNION ALL
    SELECT 'int_energy_daily', 'intermediate', count(*), count(DISTINCT plant_id),
        sum(daily_compressor_energy_kwh) FROM ${int_energy_daily}
    UNION ALL
    SELECT 'int_batch_summary', 'intermediate', count(*), count(DISTINCT plant_id),
        sum(mass_kg_initial) FROM ${int_batch_summary}
    UNION ALL
    SELECT 'mart_energy_overview', 'marts', count(*), count(DISTINCT plant_id),
        sum(daily_compressor_energy_kwh) FROM ${mart_energy_overview}
    UNION ALL
    SELECT 'mart_batch_quality', 'marts', count(*), count(DISTINCT plant_id),
        sum(total_mass_kg) FROM ${mart_batch_quality}
)
SELECT * FROM figures
