SELECT date, fruit_type, count(*) AS plants,
    sum(daily_compressor_energy_kwh) AS compressor_energy_kwh
FROM ${mart_energy_overview}
GROUP BY ALL
