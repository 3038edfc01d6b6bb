WITH knots AS (
    SELECT plant_id, date_trunc('month', datetime) AS period, datetime, t2m AS t_ambient,
        rh2m / 100 AS rh_ambient, ps * 1000 AS p_pa, allsky_sfc_sw_dwn AS ghi, ws10m AS wind_speed,
        t2mdew AS dew_point, tsoil_54cm AS t_soil
    FROM ${merged_weather}
), spans AS (
    SELECT plant_id, period, min(datetime) AS first_ts, max(datetime) AS last_ts
    FROM knots GROUP BY ALL
), minutes AS (
    SELECT plant_id, first_ts,
        unnest(generate_series(date_trunc('minute', first_ts), last_ts, INTERVAL 1 MINUTE))
            AS moment
    FROM spans
), known AS (
    SELECT *, lead(datetime) OVER series AS next_ts, lead(value) OVER series AS next_value
    FROM (UNPIVOT knots ON COLUMNS(* EXCLUDE (plant_id, period, datetime)))
    JOIN spans USING (plant_id, period)
    WINDOW series AS (PARTITION BY plant_id, period, name ORDER BY datetime)
), filled AS (
    SELECT plant_id, moment, name,
        value + coalesce((next_value - value) * epoch(moment - datetime)
            / epoch(next_ts - datetime), 0)
            AS value
    FROM (
        SELECT *, unnest(generate_series(
            date_trunc('minute', datetime), coalesce(next_ts, last_ts), INTERVAL 1 MINUTE))
                AS moment
        FROM known)
    WHERE moment >= datetime AND moment IS DISTINCT FROM next_ts
), wide AS (
    PIVOT filled
    ON name IN ('t_ambient', 'rh_ambient', 'p_pa', 'ghi', 'wind_speed', 'dew_point', 't_soil')
    USING max(value)
)
SELECT plant_id, moment AS datetime, wide.* EXCLUDE (plant_id, moment), year(moment)::INT AS year,
    month(moment)::INT AS month, day(moment)::INT AS day, hour(moment)::INT AS hour,
    minute(moment)::INT AS minute, dayofyear(moment)::INT AS day_of_year
FROM minutes LEFT JOIN wide USING (plant_id, moment)
WHERE moment >= first_ts
