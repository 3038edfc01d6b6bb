WITH cells AS (
    SELECT plant_id, fruit_type, datetime, sensor, value_c,
        value_c - lag(value_c) OVER probe AS step_c,
        CASE sensor WHEN 't_pulp' THEN 0.04
            WHEN 't_evap_out_air' THEN if(cooling_call = 1, 0.10, 0.18)
            ELSE if(cooling_call = 1, 0.08, 0.15) END::DOUBLE AS sigma,
        datetime - lag(datetime) OVER probe AS gap
    FROM ${instants} UNPIVOT INCLUDE NULLS (
        value_c FOR sensor IN (t_room, t_pulp, t_evap_in_air, t_evap_out_air))
    WINDOW probe AS (PARTITION BY plant_id, fruit_type, sensor ORDER BY datetime)
)
SELECT * EXCLUDE (gap)
FROM cells WHERE gap <= INTERVAL 20 SECOND AND abs(step_c) > 4 * sqrt(2) * sigma
