WITH readings AS ${clean_readings}
SELECT * EXCLUDE (cooling) FROM ${climate_hours}
