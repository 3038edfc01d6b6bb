SELECT plant_id, fruit_type, event_ts::DATE AS date,
    MAP {'arrival': 'received', 'dispatch': 'shipped',
        'dispatch_eod': 'cleared'}[event_type] AS flow,
    count(*) AS event_count, count(DISTINCT batch_id) AS batch_count, sum(mass_kg) AS mass_kg
FROM (SELECT DISTINCT * FROM ${clean_events})
GROUP BY ALL
