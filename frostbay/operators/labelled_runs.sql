-- Numbers the runs among the `labelled` rows that the enclosing query defines: stretches of one
-- room and `series` that keep their `label` with no gap over a minute.
SELECT *, sum(starts::INT) OVER (PARTITION BY plant_id, fruit_type, series ORDER BY datetime) AS run
FROM (
    SELECT *, (label = lag(label) OVER w AND datetime - lag(datetime) OVER w <= INTERVAL 60 SECOND)
        IS NOT TRUE AS starts
    FROM labelled
    WINDOW w AS (PARTITION BY plant_id, fruit_type, series ORDER BY datetime))
