WITH readings AS ${clean_readings}
SELECT * EXCLUDE (readings, cooling) FROM ${climate_hours}
