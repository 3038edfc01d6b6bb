"""Deduplication by key. Both operators are aggregates, so partial aggregation reduces hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, pmod, spark_partition_id, struct

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.operators.sizing import estimate_num_partitions

_READING_KEY = (*ROOM_KEY_COLUMNS, "datetime")
# The input is skewed if a partition would exceed this multiple of the average row count.
_SKEW_FACTOR = 3


def deduplicate_readings(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per room and `datetime`, with the maximum non-null value of each column.

    Nearly every key is unique, so a task's aggregation hash table holds all of its rows. Large
    inputs are therefore repartitioned first. If the keys are skewed, duplicates from each input
    partition are pre-aggregated separately before the final aggregation.
    """
    max_aggs = [F.max(name).alias(name) for name in columns]
    if num_partitions := estimate_num_partitions(readings):
        readings = readings.select(*_READING_KEY, *columns)
        if _is_skewed(readings, num_partitions):
            salted = readings.withColumn("_part", spark_partition_id())
            salted_key = (*_READING_KEY, "_part")
            readings = (
                salted.repartition(num_partitions, *salted_key)
                .groupBy(*salted_key)
                .agg(*max_aggs)
            )
        readings = readings.repartition(num_partitions, *_READING_KEY)
    return readings.groupBy(*_READING_KEY).agg(*max_aggs)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last by the `order_by` columns for each key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_winner")).select(*keys, "_winner.*")


def _is_skewed(readings: DataFrame, num_partitions: int) -> bool:
    partition_counts = readings.groupBy(
        pmod(F.hash(*_READING_KEY), lit(num_partitions))
    ).count()
    return bool(
        partition_counts.select(
            F.max("count") * num_partitions > F.sum("count") * _SKEW_FACTOR
        ).first()[0]
    )
