WITH labelled AS (SELECT *, 1 AS series, cooling_call = 1 AS label FROM ${instants})
SELECT plant_id, fruit_type, min(datetime) AS start_ts, max(datetime) AS end_ts,
    count(*) AS instants,
    epoch(end_ts - start_ts) + 10 AS on_seconds, sum(w_compressor_kw / 360) AS energy_kwh,
    epoch(start_ts - lag(end_ts) OVER (PARTITION BY plant_id, fruit_type ORDER BY run)) - 10
        AS rest_seconds
FROM ${labelled_runs}
WHERE label
GROUP BY plant_id, fruit_type, run
