-- The quality mart of the enclosing query's `batches`, counting those that are `delivered`.
SELECT plant_id, fruit_type, quality_grade, date_trunc('month', arrival_ts)::DATE AS month,
    count(*) AS batch_count, sum(mass_kg_initial) AS total_mass_kg,
    avg((mass_kg_initial - mass_kg_remaining) / nullif(mass_kg_initial, 0) * 100)
        AS avg_weight_loss_pct,
    avg(date_sub('minute', arrival_ts, final_dispatch_ts) / 60) AS avg_residence_hours,
    avg(tunnel_exit_temp_c) AS avg_tunnel_exit_temp_c,
    count(*) FILTER (delivered) AS new_batches
FROM batches
WHERE final_dispatch_ts IS NOT NULL
GROUP BY ALL
