WITH counts AS (
    SELECT scope, if(scope = 'fruit', fruit_type, NULL) AS fruit_type, quality_grade,
        count(*) AS batch_count
    FROM (SELECT *, unnest(['fruit', 'all']) AS scope FROM batches_ext)
    WHERE final_dispatch_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, batch_count / sum(batch_count) OVER (PARTITION BY scope, fruit_type) AS share FROM counts
