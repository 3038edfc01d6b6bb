WITH spaced AS (
    SELECT *, epoch(lead(datetime)
        OVER (PARTITION BY plant_id, fruit_type ORDER BY datetime) - datetime)
        AS gap, if(gap <= 60, gap, 10) AS lasts
    FROM ${instants} WHERE w_compressor_kw IS NOT NULL
), measured AS (
    SELECT plant_id, fruit_type, datetime::DATE AS date, sum(lasts) AS covered,
        sum(w_compressor_kw * lasts / 3600) AS measured_kwh
    FROM spaced GROUP BY ALL
), nominal AS (
    SELECT plant_id, fruit_type, datetime::DATE AS date, sum(w_compressor_kw / 360) AS nominal_kwh
    FROM ${clean_readings} GROUP BY ALL
)
SELECT nominal.*, coalesce(covered, 0) AS covered_seconds, measured_kwh,
    measured_kwh * 86400 / covered AS full_day_kwh
FROM nominal LEFT JOIN measured USING (plant_id, fruit_type, date)
