SELECT plant_id, fruit_type, date_trunc('month', datetime)::DATE AS month,
    count(*) FILTER (origin <> 'delivered') AS rows_before,
    count(*) FILTER (origin = 'removed') AS rows_removed,
    count(*) FILTER (origin = 'delivered') AS rows_delivered,
    count(*) FILTER (origin <> 'removed') AS rows_after,
    sum(w_compressor_kw / 360) FILTER (origin <> 'removed') AS energy_kwh
FROM ${stored_and_delivered_readings}
GROUP BY ALL
