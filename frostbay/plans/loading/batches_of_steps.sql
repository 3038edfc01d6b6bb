-- The batches closed by the booking `steps` that the enclosing query defines.
SELECT plant_id, h.batch.batch_id, fruit_type, h.batch.arrival_ts, h.batch.mass_kg_initial,
    h.batch.mass_kg_remaining, h.batch.tunnel_exit_temp_c, h.batch.quality_grade,
    coalesce(h.batch.first_dispatch_ts, ts) AS first_dispatch_ts, ts AS final_dispatch_ts
FROM (SELECT *, unnest(handled) AS h FROM steps)
WHERE clears OR (h.taken > 0 AND h.batch.mass_kg_remaining <= 1e-9)
