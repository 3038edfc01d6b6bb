-- The 24 hours of each room's months with events, with the month's working days and season weight.
SELECT plant_id, fruit_type, month, unnest(range(24))::INT AS hour_of_day, active_days,
    monthly_weight[month(month)] * coalesce(
        [y.weight FOR y IN yearly_weight IF y.crop_year = year(month)][1],
        list_max(yearly_weight).weight) AS weight
FROM (
    SELECT plant_id, fruit_type, date_trunc('month', event_ts)::DATE AS month,
        count(DISTINCT event_ts::DATE) AS active_days
    FROM events_ext GROUP BY ALL
) JOIN fruit_config USING (fruit_type)
