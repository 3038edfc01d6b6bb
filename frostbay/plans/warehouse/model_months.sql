-- Each model's rows and control total per plant and month.
WITH model_rows(model, plant_id, ts, value) AS (
    SELECT 'stg_telemetry', plant_id, datetime, w_compressor_kw FROM ${stg_telemetry}
    UNION ALL SELECT 'stg_events', plant_id, event_ts, mass_kg FROM ${stg_events}
    UNION ALL SELECT 'stg_batches', plant_id, arrival_ts, mass_kg_initial FROM ${stg_batches}
    UNION ALL SELECT 'stg_satellite', plant_id, datetime, temp_2m FROM ${stg_satellite}
    UNION ALL SELECT 'int_telemetry_hourly', plant_id, date, compressor_energy_kwh
    FROM ${int_telemetry_hourly}
    UNION ALL SELECT 'int_evaporator_hourly', plant_id, date, q_sensible_kw
    FROM ${int_evaporator_hourly}
    UNION ALL SELECT 'int_energy_daily', plant_id, date, daily_compressor_energy_kwh
    FROM ${int_energy_daily}
    UNION ALL SELECT 'int_batch_summary', plant_id, arrival_date, mass_kg_initial
    FROM ${int_batch_summary}
    UNION ALL SELECT 'mart_energy_overview', plant_id, date, daily_compressor_energy_kwh
    FROM ${mart_energy_overview}
    UNION ALL SELECT 'mart_batch_quality', plant_id, month, total_mass_kg FROM ${mart_batch_quality}
)
SELECT model, plant_id, date_trunc('month', ts)::DATE AS month, count(*) AS row_count,
    sum(value) AS control_total
FROM model_rows
GROUP BY ALL
