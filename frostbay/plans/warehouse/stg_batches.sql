SELECT plant_id, batch_id, fruit_type, quality_grade, arrival_ts, first_dispatch_ts,
    final_dispatch_ts, mass_kg_initial, mass_kg_remaining, tunnel_exit_temp_c
FROM ${clean_batches}
