WITH steps AS (
    SELECT plant_id, fruit_type, sensor, cooling_call = 1 AS cooling,
        value - lag(value) OVER probe AS step, datetime - lag(datetime) OVER probe AS gap,
        CASE sensor WHEN 't_pulp' THEN 0.04 WHEN 't_evap_out_air' THEN if(cooling, 0.10, 0.18)
            ELSE if(cooling, 0.08, 0.15) END::DOUBLE AS rated_sigma
    FROM ${instants} UNPIVOT INCLUDE NULLS (
        value FOR sensor IN (t_room, t_pulp, t_evap_in_air, t_evap_out_air))
    WINDOW probe AS (PARTITION BY plant_id, fruit_type, sensor ORDER BY datetime)
)
SELECT plant_id, fruit_type, cooling, sensor, count(*) AS steps, rated_sigma,
    avg(abs(step)) * sqrt(pi()) / 2 AS measured_sigma, measured_sigma / rated_sigma AS noise_ratio
FROM steps
WHERE gap <= INTERVAL 20 SECOND AND step IS NOT NULL
GROUP BY plant_id, fruit_type, cooling, sensor, rated_sigma
