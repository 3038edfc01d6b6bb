WITH actual AS (
    SELECT plant_id, fruit_type, date_trunc('month', event_ts)::DATE AS month,
        hour(event_ts) AS hour_of_day, count(DISTINCT event_ts) AS seen
    FROM events_ext WHERE event_type = 'dispatch'
    GROUP BY ALL
)
SELECT plan.*,
    active_days * least(60, weight * [0, 0, 0, 0, 0, 0, 0, 0, 0.05, 0.1, 0.15, 0.2, 0.4, 0.5, 0.8,
        1, 1.2, 1, 0.5, 0.2, 0.05, 0, 0, 0][plan.hour_of_day + 1]) AS expected_shipments,
    coalesce(seen, 0) AS actual_shipments,
    actual_shipments / nullif(expected_shipments, 0) AS shipment_index
FROM ${planned_hours} plan LEFT JOIN actual USING (plant_id, fruit_type, month, hour_of_day)
