SELECT plant_id, fruit_type, event_ts,
    sum(if(event_type = 'arrival', mass_kg, 0)) AS in_kg,
    sum(if(event_type = 'arrival', 0, mass_kg)) AS out_kg,
    sum(sum(change_kg)) OVER (PARTITION BY plant_id, fruit_type ORDER BY event_ts) AS level_kg
FROM ${stock_movements}
GROUP BY plant_id, fruit_type, event_ts
