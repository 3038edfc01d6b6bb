SELECT plant_id, fruit_type, quality_grade, arrival_ts::DATE AS arrival_date,
    date_sub('minute', arrival_ts, final_dispatch_ts) / 60 AS residence_hours, mass_kg_initial,
    mass_kg_initial - mass_kg_remaining AS weight_loss_kg,
    weight_loss_kg / nullif(mass_kg_initial, 0) * 100 AS weight_loss_pct, tunnel_exit_temp_c
FROM ${clean_batches}
WHERE final_dispatch_ts IS NOT NULL
