-- The energy mart of the `readings` that the enclosing query defines.
WITH judged AS (
    SELECT *, cooling.output / cooling.power AS cop,
        cooling.power > 0.01 AND cop <= 2.5 AS believable
    FROM ${climate_hours}
)
SELECT plant_id, fruit_type, date::DATE AS date,
    sum(compressor_energy_kwh) AS daily_compressor_energy_kwh,
    avg(one_hour_duty_cycle_cooling) AS daily_one_hour_duty_cycle_cooling,
    greatest(avg(cop) FILTER (believable), 0) AS daily_avg_sensible_cop,
    avg(cooling.output) FILTER (believable) AS daily_avg_q_sensible_kw
FROM judged
GROUP BY ALL
HAVING bool_or(believable)
