-- The batch table with NaN as null.
SELECT * REPLACE (
    nullif(mass_kg_initial, 'NaN') AS mass_kg_initial,
    nullif(mass_kg_remaining, 'NaN') AS mass_kg_remaining,
    nullif(tunnel_exit_temp_c, 'NaN') AS tunnel_exit_temp_c)
FROM batches_ext
