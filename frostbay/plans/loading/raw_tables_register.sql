SELECT raw_table, plant_id, date_trunc('month', ts)::DATE AS month, count(*) AS row_count,
    count(DISTINCT fruit_type) AS fruit_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM ${raw_rows}
GROUP BY ALL
