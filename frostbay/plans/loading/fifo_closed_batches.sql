WITH steps AS ${single_run_steps}
SELECT * FROM ${batches_of_steps}
