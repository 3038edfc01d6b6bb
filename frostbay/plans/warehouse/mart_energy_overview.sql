WITH readings AS ${clean_readings}
SELECT * FROM ${energy_days}
