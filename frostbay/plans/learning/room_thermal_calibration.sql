WITH minutes AS (
    SELECT plant_id, fruit_type, date_trunc('minute', datetime) AS minute_ts,
        date_trunc('hour', datetime) AS hour_ts, avg(t_room) AS t, avg(w_compressor_kw) AS power
    FROM ${clean_readings} GROUP BY ALL
), observed AS (
    SELECT plant_id, fruit_type, t_ambient - m.t AS lift, m.power, n.t - m.t AS change
    FROM minutes m JOIN ${ambient_hours} USING (plant_id, hour_ts)
    JOIN minutes n USING (plant_id, fruit_type)
    WHERE n.minute_ts = m.minute_ts + INTERVAL 1 MINUTE AND lift + m.power + change IS NOT NULL
), sums AS (
    SELECT plant_id, fruit_type, sum(lift * lift) AS ll, sum(lift * power) AS lp,
        sum(power * power) AS pp, sum(lift * change) AS lc, sum(power * change) AS pc
    FROM observed GROUP BY ALL HAVING count(*) >= 60
), fits AS (
    SELECT plant_id, fruit_type,
        if(lp * lp / nullif(ll * pp, 0) <= 0.999999, ll * pp - lp * lp, NULL) AS det,
        (lc * pp - pc * lp) / det AS a, (lc * lp - pc * ll) / det AS b
    FROM sums
)
SELECT plant_id, fruit_type, count(*) AS samples, a AS leak_per_min, b AS cooling_c_per_kw_min,
    sqrt(avg(pow(change - a * lift + b * power, 2))) AS rmse_c
FROM observed JOIN fits USING (plant_id, fruit_type)
GROUP BY ALL
