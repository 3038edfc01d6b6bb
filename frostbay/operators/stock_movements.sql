-- The distinct events that move a known mass.
SELECT DISTINCT *, if(event_type = 'arrival', mass_kg, -mass_kg) AS change_kg
FROM ${clean_events}
WHERE mass_kg IS NOT NULL AND event_type IN ('arrival', 'dispatch', 'dispatch_eod')
