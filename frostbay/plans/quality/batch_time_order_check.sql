SELECT plant_id, fruit_type, batch_id, arrival_ts, first_dispatch_ts, final_dispatch_ts,
    (first_dispatch_ts < arrival_ts) IS TRUE AS first_before_arrival,
    (final_dispatch_ts < first_dispatch_ts) IS TRUE AS final_before_first,
    (final_dispatch_ts < arrival_ts) IS TRUE AS final_before_arrival
FROM batches_ext
WHERE first_before_arrival OR final_before_first OR final_before_arrival
