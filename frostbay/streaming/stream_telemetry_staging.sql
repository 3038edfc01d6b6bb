SELECT plant_id, fruit_type, datetime::DATE AS date, count(*) AS row_count,
    count(w_compressor_kw) AS power_count, sum(w_compressor_kw) AS power_sum_kw,
    min(datetime) AS first_ts, max(datetime) AS last_ts
FROM ${stg_telemetry}
GROUP BY ALL
