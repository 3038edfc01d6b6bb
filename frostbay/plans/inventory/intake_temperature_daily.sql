SELECT plant_id, fruit_type, event_ts::DATE AS date, count(*) AS arrivals,
    sum(mass_kg) AS intake_kg,
    sum(mass_kg * tunnel_exit_temp_c) / sum(mass_kg) FILTER (tunnel_exit_temp_c IS NOT NULL)
        AS intake_temp_c,
    max(tunnel_exit_temp_c) AS max_temp_c, tunnel_exit_fruit_temp AS target_temp_c
FROM ${stock_movements} LEFT JOIN fruit_config USING (fruit_type)
WHERE event_type = 'arrival' AND mass_kg > 0
GROUP BY ALL
