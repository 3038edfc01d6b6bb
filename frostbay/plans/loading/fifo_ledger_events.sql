WITH steps AS MATERIALIZED ${single_run_steps}
SELECT * FROM ${events_of_steps}
