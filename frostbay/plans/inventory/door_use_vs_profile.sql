WITH opened AS (
    SELECT DISTINCT *, opened_ts::DATE AS day FROM door_openings WHERE door IN ('ext', 'int')
), uses AS (
    SELECT plant_id, fruit_type, opened_ts AS ts, door AS opened, NULL AS needed FROM opened
    UNION ALL
    SELECT plant_id, fruit_type, event_ts, NULL,
        CASE event_type WHEN 'arrival' THEN 'int' WHEN 'dispatch' THEN 'ext' END
    FROM (SELECT DISTINCT plant_id, fruit_type, event_ts, event_ts::DATE AS day, event_type
        FROM events_ext)
    SEMI JOIN opened USING (plant_id, fruit_type, day)
), errands AS (
    SELECT door, unnest(range(24))::INT AS hour_of_day, share * unnest(rates)::DOUBLE AS per_day
    FROM (VALUES
        ('ext', 0.5, [0, 0, 0, 0, 0, 0.02, 0.05, 0.1, 0.2, 0.25, 0.2, 0.15,
            0.1, 0.1, 0.15, 0.2, 0.25, 0.2, 0.1, 0.05, 0.02, 0, 0, 0]),
        ('int', 0.7, [0.02, 0.02, 0.02, 0.02, 0.02, 0.05, 0.2, 0.5, 1, 1.2, 1.3, 1.2,
            1, 0.8, 1, 1.2, 1.3, 1.1, 0.6, 0.2, 0.08, 0.05, 0.02, 0.02])
    ) AS profiles(door, share, rates)
)
SELECT plant_id, fruit_type, date_trunc('month', ts)::DATE AS month, door, hour_of_day,
    count(DISTINCT ts::DATE) AS logged_days,
    count(*) FILTER (opened = door AND hour(ts) = hour_of_day) AS openings,
    count(*) FILTER (needed = door AND hour(ts) = hour_of_day) AS movements,
    logged_days * per_day AS background,
    openings / nullif(background + movements, 0) AS use_index
FROM uses, errands
GROUP BY plant_id, fruit_type, month, hour_of_day, door, per_day
