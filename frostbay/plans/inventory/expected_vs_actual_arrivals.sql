WITH actual AS (
    SELECT plant_id, fruit_type, date_trunc('month', event_ts)::DATE AS month,
        hour(event_ts) AS hour_of_day, count(*) AS seen
    FROM (SELECT DISTINCT * FROM ${clean_events} WHERE event_type = 'arrival')
    GROUP BY ALL
)
SELECT plan.*,
    active_days * least(60, weight * [0, 0, 0, 0, 0, 0.05, 0.2, 0.6, 1.2, 1.5, 1.2, 0.8, 0.6, 0.5,
        0.8, 1, 1.2, 1, 0.5, 0.2, 0.05, 0, 0, 0][plan.hour_of_day + 1]) AS expected_arrivals,
    coalesce(seen, 0) AS actual_arrivals,
    actual_arrivals / nullif(expected_arrivals, 0) AS arrival_index
FROM ${planned_hours} plan LEFT JOIN actual USING (plant_id, fruit_type, month, hour_of_day)
