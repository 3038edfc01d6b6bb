"""Estimate partition counts so that per-task memory stays bounded as the input grows.

Spark sizes tasks by compressed bytes, up to a fixed number of shuffle partitions. Readings take ten
times their on-disk size in a hash table or sort buffer, and one task may hold several at once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from frostbay.workspace import file_bytes

# About half a million readings.
FILE_BYTES_PER_TASK = 8 << 20


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return a partition count for `df`, or None if Spark's default keeps tasks small enough."""
    spark = df.sparkSession
    required_partitions = math.ceil(file_bytes(df) / FILE_BYTES_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return max(required_partitions, shuffle_partitions)
