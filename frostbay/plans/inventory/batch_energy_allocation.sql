WITH stays AS (
    SELECT plant_id, fruit_type, batch_id, arrival_ts, max(final_dispatch_ts) AS left_ts,
        max(mass_kg_initial) AS mass_kg
    FROM ${clean_batches} WHERE final_dispatch_ts IS NOT NULL AND mass_kg_initial > 0 GROUP BY ALL
), shares AS (
    SELECT stays.*, w_compressor_kw / 360 * mass_kg
        / sum(mass_kg) OVER (PARTITION BY plant_id, fruit_type, datetime) AS kwh
    FROM stays JOIN ${instants} USING (plant_id, fruit_type)
    WHERE arrival_ts <= datetime AND datetime < left_ts AND w_compressor_kw IS NOT NULL
)
SELECT plant_id, fruit_type, batch_id, arrival_ts, mass_kg, count(*) AS instants,
    sum(kwh) AS energy_kwh, energy_kwh * 1000 / mass_kg AS kwh_per_tonne
FROM shares
GROUP BY plant_id, fruit_type, batch_id, arrival_ts, mass_kg
