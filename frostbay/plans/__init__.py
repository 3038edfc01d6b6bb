"""Batch jobs, with one package per subject area.

A job is a function `(spark, data_dir, ...)` that returns a DataFrame. Jobs that write tables also
take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Each job is defined
alongside the DataFrame-to-DataFrame transformation that implements it.
"""
