-- The ledger of the booking `steps` that the enclosing query defines.
WITH touched AS (SELECT *, unnest(handled) AS h FROM steps),
moves AS (
    SELECT plant_id, fruit_type, seq, ts, 'arrival' AS event_type, handled[-1].batch AS batch,
        handled[-1].batch.mass_kg_initial AS mass_kg
    FROM steps WHERE arrives
    UNION ALL
    SELECT plant_id, fruit_type, seq, ts, 'dispatch', h.batch, h.taken
    FROM touched WHERE h.taken > 0
    UNION ALL
    SELECT plant_id, fruit_type, seq, ts, 'dispatch_eod', h.batch, h.batch.mass_kg_remaining
    FROM touched WHERE clears AND (h.taken = 0 OR h.batch.mass_kg_remaining > 1e-9)
)
SELECT plant_id, fruit_type, seq, event_type, batch.batch_id, ts AS event_ts, mass_kg,
    batch.quality_grade, batch.tunnel_exit_temp_c
FROM moves
