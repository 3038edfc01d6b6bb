SELECT fruit_type, date_trunc('month', arrival_ts)::DATE AS month, year(arrival_ts)::INT AS year,
    count(*) AS batch_count, sum(mass_kg_initial) AS throughput_kg
FROM ${clean_batches}
WHERE final_dispatch_ts IS NOT NULL
GROUP BY ALL
