WITH ledger AS (
    SELECT plant_id, fruit_type, batch_id, count(*) AS n,
        count(*) FILTER (event_type = 'arrival') AS arrivals,
        sum(mass_kg) FILTER (event_type = 'arrival') AS arrived,
        sum(mass_kg) FILTER (event_type = 'dispatch') AS shipped,
        [min(event_ts) FILTER (event_type = 'arrival'),
            min(event_ts) FILTER (event_type <> 'arrival'),
            max(event_ts) FILTER (event_type <> 'arrival')] AS times
    FROM (SELECT DISTINCT * FROM ${clean_events})
    WHERE event_type IN ('arrival', 'dispatch', 'dispatch_eod')
    GROUP BY ALL
), closed AS (
    SELECT plant_id, fruit_type, batch_id, count(*) AS n, sum(mass_kg_initial) AS arrived,
        sum(mass_kg_initial - mass_kg_remaining) AS shipped,
        first([arrival_ts, first_dispatch_ts, final_dispatch_ts]) AS times
    FROM (SELECT DISTINCT * FROM ${clean_batches})
    WHERE final_dispatch_ts IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT plant_id, fruit_type, batch_id, coalesce(l.n, 0) AS event_rows,
        coalesce(c.n, 0) AS batch_rows,
        coalesce(l.arrived, 0) - coalesce(c.arrived, 0) AS arrival_gap_kg,
        coalesce(l.shipped, 0) - coalesce(c.shipped, 0) AS dispatch_gap_kg,
        CASE WHEN l.n IS NULL THEN 'no_events' WHEN c.n IS NULL THEN 'no_closed_row'
            WHEN c.n > 1 OR arrivals > 1 THEN 'reused_id'
            WHEN abs(arrival_gap_kg) > 0.001 OR abs(dispatch_gap_kg) > 0.001 THEN 'mass'
            WHEN l.times IS DISTINCT FROM c.times THEN 'time' END AS finding
    FROM ledger l FULL JOIN closed c USING (plant_id, fruit_type, batch_id)
)
SELECT plant_id, fruit_type, batch_id, finding, event_rows, batch_rows, arrival_gap_kg,
    dispatch_gap_kg
FROM compared
WHERE finding IS NOT NULL
