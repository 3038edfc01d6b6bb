WITH stays AS (
    SELECT plant_id, fruit_type, batch_id, arrival_ts, max(final_dispatch_ts) AS left_ts,
        max(mass_kg_initial) AS mass_kg
    FROM ${clean_batches} WHERE final_dispatch_ts IS NOT NULL AND mass_kg_initial > 0 GROUP BY ALL
), rates AS (
    SELECT plant_id, fruit_type, datetime, k_p * 610.78 * (
        exp(17.27 * t_pulp / nullif(t_pulp + 237.3, 0))
        - rh_room * exp(17.27 * t_room / nullif(t_room + 237.3, 0))) AS rate
    FROM ${instants} JOIN fruit_config USING (fruit_type)
), dispatches AS (SELECT * FROM ${stock_movements} WHERE event_type = 'dispatch'),
losses AS (
    SELECT plant_id, fruit_type, batch_id, arrival_ts, 10 * greatest(rate, 0) * greatest(mass_kg - (
        SELECT coalesce(sum(d.mass_kg), 0) FROM dispatches d
        WHERE d.plant_id = s.plant_id AND d.fruit_type = s.fruit_type AND d.batch_id = s.batch_id
            AND d.event_ts BETWEEN s.arrival_ts AND rates.datetime), 0) AS lost_kg
    FROM stays s JOIN rates USING (plant_id, fruit_type)
    WHERE arrival_ts <= datetime AND datetime < left_ts AND rate IS NOT NULL
)
SELECT plant_id, fruit_type, batch_id, arrival_ts, mass_kg, count(lost_kg) AS instants,
    if(left_ts > arrival_ts, 10 * instants / epoch(left_ts - arrival_ts), NULL) AS coverage,
    sum(lost_kg) AS water_loss_kg, 100 * water_loss_kg / mass_kg AS water_loss_pct
FROM stays LEFT JOIN losses USING (plant_id, fruit_type, batch_id, arrival_ts)
GROUP BY plant_id, fruit_type, batch_id, arrival_ts, left_ts, mass_kg
