WITH mart AS (
    SELECT plant_id, fruit_type, date, daily_avg_sensible_cop AS cop FROM ${mart_energy_overview}
)
SELECT today.*,
    count(*) FILTER (today.date - past.date < 7) AS recent_days,
    avg(past.cop) FILTER (today.date - past.date < 7) AS recent_cop,
    count(*) FILTER (today.date - past.date >= 7) AS baseline_days,
    avg(past.cop) FILTER (today.date - past.date >= 7) AS baseline_cop,
    recent_cop / nullif(baseline_cop, 0) AS cop_ratio
FROM mart today JOIN mart past USING (plant_id, fruit_type)
WHERE past.date <= today.date
GROUP BY today.plant_id, today.fruit_type, today.date, today.cop
