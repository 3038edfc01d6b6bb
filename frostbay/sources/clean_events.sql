-- The ledger with NaN as null.
SELECT * REPLACE (
    nullif(mass_kg, 'NaN') AS mass_kg,
    nullif(tunnel_exit_temp_c, 'NaN') AS tunnel_exit_temp_c)
FROM events_ext
