-- The rows of all raw tables but the weather, once all waiting months are loaded.
WITH periods AS MATERIALIZED (
    SELECT *, TIMESTAMP 'infinity' AS period_end, 'month' AS run_unit FROM ${restored_states}
)
SELECT * FROM ${loaded_lake}
