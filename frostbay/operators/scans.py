"""Running aggregates (prefix scans) over a key's full history.

A window partitioned by key would sort that history in one task. These operators use one block
per key and day instead: each block is scanned independently, one summary row per block is
scanned per key to get each block's carry-in value, and that is joined back. The only per-key
step thus processes one row per calendar day, however many rows the key has.

The result keeps its `BLOCK` column, so downstream operators reuse the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
)

from frostbay.functions.clock import day_of
from frostbay.functions.values import as_column
from frostbay.operators.sizing import estimate_num_partitions
from frostbay.operators.windows import preceding_window, cumulative_window

BLOCK = "_block"


def partition_by_block(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Partition by key and `BLOCK`, which is the day of `time` unless the caller has set it.

    The repartition is explicit because a window could otherwise reuse key-only partitioning
    from an upstream join. Rows with a null key or block belong to no series and are dropped.
    """
    if BLOCK not in df.columns:
        df = df.withColumn(BLOCK, day_of(time))
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in (*keys, BLOCK))
    valid_df = df.where(keys_not_null)
    num_partitions = estimate_num_partitions(df)
    return (
        valid_df.repartition(num_partitions, *keys, BLOCK)
        if num_partitions
        else valid_df.repartition(*keys, BLOCK)
    )


def partition_by_block_for_reuse(
    df: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Apply `partition_by_block` so that a scan and its block summaries share one shuffle.

    Spark reuses a shuffle only if both consumers read the same columns. Passing the columns through
    a generator stops it from pruning the two branches differently and running the upstream plan
    twice. Callers should therefore select only the columns they need first.
    """
    partitioned_df = partition_by_block(df, keys, time)
    payload_cols = [
        name for name in partitioned_df.columns if name not in (*keys, BLOCK)
    ]
    return partitioned_df.select(*keys, BLOCK, inline(array(struct(*payload_cols))))


class RunningAggregate(NamedTuple):
    """Defines how to aggregate a value over ordered rows, over a whole block and across blocks."""

    value: Column
    along: Callable[[Column], Column]
    of_block: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum that treats nulls as zero."""
    return RunningAggregate(
        as_column(value),
        along=F.sum,
        of_block=lambda value, _: F.sum(value),
        combine=lambda carry, local: coalesce(carry + local, carry, local, lit(0)),
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Return a running minimum."""
    return RunningAggregate(
        as_column(value), F.min, lambda value, _: F.min(value), least
    )


def last_non_null(value: Column | str) -> RunningAggregate:
    """Return a running aggregate that forward-fills the last non-null value."""
    return RunningAggregate(
        as_column(value),
        along=lambda value: last(value, ignorenulls=True),
        of_block=lambda value, time: max_by(value, when(value.isNotNull(), time)),
        combine=lambda carry, local: coalesce(local, carry),
    )


def scan(
    df: DataFrame, keys: Sequence[str], time: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running `aggregates` per key, including the current row. `time` must be unique per key."""
    block_keys = [*keys, BLOCK]
    partitioned_df = partition_by_block_for_reuse(df, keys, time)
    carry_window = preceding_window(keys, BLOCK)
    local_window = cumulative_window(block_keys, time)
    summary_df = partitioned_df.groupBy(*block_keys).agg(
        *[
            agg.of_block(agg.value, col(time)).alias(f"_{name}")
            for name, agg in aggregates.items()
        ]
    )
    carry_cols, local_cols, combined_cols = {}, {}, {}
    for name, agg in aggregates.items():
        carry_cols[f"_{name}"] = agg.along(col(f"_{name}")).over(carry_window)
        local_cols[name] = agg.along(agg.value).over(local_window)
        combined_cols[name] = agg.combine(col(f"_{name}"), col(name))
    joined_df = partitioned_df.withColumns(local_cols).join(
        summary_df.withColumns(carry_cols), block_keys, "left"
    )
    return joined_df.withColumns(combined_cols).drop(*carry_cols)


def with_hysteresis_state(
    df: DataFrame, keys: Sequence[str], time: str, name: str, on: Column, off: Column
) -> DataFrame:
    """Add a state column with hysteresis: 1 if `on`, 0 if `off`, otherwise the previous state.

    The initial state is 0.
    """
    state_df = scan(df, keys, time, **{name: last_non_null(when(on, 1).when(off, 0))})
    return state_df.withColumn(name, coalesce(name, lit(0)))
