WITH readings AS ${clean_readings}
SELECT plant_id, fruit_type, date, cooling.output AS q_sensible_kw,
    cooling.power AS w_compressor_kw, cooling.output / nullif(cooling.power, 0) AS cop
FROM ${climate_hours}
WHERE cooling IS NOT NULL
