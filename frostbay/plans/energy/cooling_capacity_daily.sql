WITH readings AS ${clean_readings},
hours AS (
    SELECT h.plant_id, fruit_type, date::DATE AS date,
        if(cooling IS NULL, 0, one_hour_duty_cycle_cooling * cooling.output) AS load_kw,
        22 * (1 - 0.007 * (t_ambient - 35)) AS capacity_kw
    FROM ${climate_hours} h JOIN ${ambient_hours} a ON a.plant_id = h.plant_id AND hour_ts = date
)
SELECT plant_id, fruit_type, date, count(*) AS hours, avg(load_kw) AS mean_load_kw,
    avg(capacity_kw) AS mean_capacity_kw, max(load_kw / capacity_kw) AS peak_use,
    min(capacity_kw - load_kw) AS least_headroom_kw
FROM hours
WHERE load_kw IS NOT NULL AND capacity_kw > 0
GROUP BY ALL
