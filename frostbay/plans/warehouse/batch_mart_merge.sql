WITH delivery AS MATERIALIZED ${fifo_closed_batches},
batches AS (
    SELECT *, false AS delivered
    FROM ${clean_batches} ANTI JOIN delivery USING (plant_id, fruit_type, batch_id, arrival_ts)
    UNION ALL BY NAME
    SELECT *, true AS delivered FROM delivery
)
SELECT * FROM ${quality_months}
