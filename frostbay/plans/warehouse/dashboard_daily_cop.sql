SELECT date, fruit_type, count(*) AS plants, avg(daily_avg_sensible_cop) AS mean_sensible_cop
FROM ${mart_energy_overview}
GROUP BY ALL
