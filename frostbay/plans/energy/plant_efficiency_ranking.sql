WITH intake AS (
    SELECT plant_id, fruit_type, arrival_date AS date, sum(mass_kg_initial / 1000) AS day_tonnes
    FROM ${int_batch_summary} GROUP BY ALL
), plants AS (
    SELECT fruit_type, date_trunc('month', date)::DATE AS month, plant_id, count(*) AS day_count,
        sum(daily_compressor_energy_kwh) AS energy_kwh, sum(day_tonnes) AS tonnes
    FROM ${int_energy_daily} JOIN intake USING (plant_id, fruit_type, date)
    WHERE daily_compressor_energy_kwh > 0 AND day_tonnes > 0
    GROUP BY ALL
)
SELECT *, energy_kwh / tonnes AS kwh_per_tonne,
    row_number() OVER (league ORDER BY round(kwh_per_tonne, 6), plant_id) AS efficiency_rank,
    sum(energy_kwh) OVER league / sum(tonnes) OVER league AS fleet_kwh_per_tonne
FROM plants
WINDOW league AS (PARTITION BY fruit_type, month)
