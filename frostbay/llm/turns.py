"""Skew-tolerant turn numbering, for data where one conversation may hold many of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from frostbay.llm.relations import sort_across_partitions
from frostbay.operators.windows import preceding_window
from frostbay.workspace import broadcast_if_small, materialize

# A conversation of up to this many rows is sorted by a single task.
MAX_TASK_TURNS = 10_000

Order = Sequence[Column | str]


def with_turn_positions(turns: DataFrame, order_by: Order) -> DataFrame:
    """Add `place`, each row's 1-based position in its conversation, and the total `n_turns`.

    Rows with a null `conv_id` are dropped.
    """
    short_df, long_df = split_by_length(
        turns.where("conv_id IS NOT NULL"), MAX_TASK_TURNS
    )
    conv_window = Window.partitionBy("conv_id")
    position = row_number().over(conv_window.orderBy(*order_by)).cast("long")
    numbered = short_df.withColumns(
        {"place": position, "n_turns": count("*").over(conv_window)}
    )
    return (
        numbered
        if long_df is None
        else numbered.unionByName(with_turn_positions_distributed(long_df, order_by))
    )


def split_by_length(
    turns: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into conversations of up to `max_turns` rows and longer ones (None if absent)."""
    counts = turns.where("conv_id IS NOT NULL").groupBy("conv_id").count()
    long_convs = broadcast_if_small(
        counts.where(col("count") > max_turns), row_bytes=24
    )
    if long_convs.isEmpty():
        return turns, None
    return turns.join(long_convs, "conv_id", "left_anti"), turns.join(
        long_convs, "conv_id", "left_semi"
    )


def with_turn_positions_distributed(turns: DataFrame, order_by: Order) -> DataFrame:
    """Like `with_turn_positions`, but use a global sort so a conversation can span partitions.

    A run is a conversation's rows in one partition. A row's `place` is its position within its run
    plus the lengths of the preceding runs.
    """
    position_columns = {
        "_run": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    sorted_turns = materialize(
        sort_across_partitions(turns, "conv_id", *order_by).withColumns(
            position_columns
        )
    )
    runs = sorted_turns.groupBy("conv_id", "_run").agg(
        F.min("_row").alias("first"), count("*").alias("length")
    )
    n_preceding = coalesce(
        F.sum("length").over(preceding_window(["conv_id"], "_run")), lit(0)
    )
    run_offsets = runs.select(
        "conv_id",
        "_run",
        (n_preceding + 1 - col("first")).alias("_shift"),
        F.sum("length").over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    return (
        sorted_turns.join(
            broadcast_if_small(run_offsets, row_bytes=48), ["conv_id", "_run"]
        )
        .withColumn("place", col("_row") + col("_shift"))
        .drop(*position_columns, "_shift")
    )
