WITH pulp AS (SELECT plant_id, fruit_type, datetime, t_pulp FROM ${clean_readings})
SELECT *, rate * 10.61 / 3.6 AS heat_w_per_tonne FROM ${respiration_rates}
