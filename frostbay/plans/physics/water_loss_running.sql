WITH stocked AS (
    SELECT i.plant_id, i.fruit_type, datetime, greatest(level_kg, 0) AS stock_kg,
        k_p * stock_kg * 610.78 * (exp(17.27 * t_pulp / nullif(t_pulp + 237.3, 0))
            - rh_room * exp(17.27 * t_room / nullif(t_room + 237.3, 0))) AS kg_per_s
    FROM (FROM ${instants} JOIN fruit_config USING (fruit_type)) i
    ASOF LEFT JOIN ${inventory_level_series} l
        ON l.plant_id = i.plant_id AND l.fruit_type = i.fruit_type AND datetime >= event_ts
)
SELECT * EXCLUDE (kg_per_s), if(kg_per_s < 0, 0, kg_per_s) * 10000 AS loss_g,
    sum(coalesce(loss_g, 0))
        OVER (PARTITION BY plant_id, fruit_type, datetime::DATE ORDER BY datetime)
        AS day_loss_g
FROM stocked
