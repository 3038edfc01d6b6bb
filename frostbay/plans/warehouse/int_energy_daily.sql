SELECT plant_id, fruit_type, date::DATE AS date,
    sum(COLUMNS('compressor_energy_kwh')) AS "daily_\0", avg(COLUMNS('one_hour_.*')) AS "daily_\0"
FROM ${int_telemetry_hourly}
GROUP BY ALL
