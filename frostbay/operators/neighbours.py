"""`lag` and `lead` over a key's full history, using windows partitioned by key and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lag, lead, lit, when

from frostbay.functions.clock import day_of, interval_seconds
from frostbay.operators.scans import BLOCK, partition_by_block

_DAY_SECONDS = 86_400


def with_previous_within(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    reach_seconds: int,
) -> DataFrame:
    """Add `previous_<column>` from the previous row if it is within `reach_seconds`, else null."""
    return _with_neighbour_within(df, keys, time, columns, reach_seconds, "previous", 1)


def with_next_within(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    reach_seconds: int,
) -> DataFrame:
    """Add `next_<column>` from the next row if it is within `reach_seconds`, else null."""
    return _with_neighbour_within(df, keys, time, columns, reach_seconds, "next", -1)


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    column: str,
    depth: int = 1,
    keep: Column | None = None,
) -> DataFrame:
    """Add `<column>_lag1` to `<column>_lag<depth>`, with no limit on the time gap.

    Most lags resolve within the same day. Only the first and last `depth` rows of each day go
    through a per-key window. `keep` filters the result and may reference the lags and `ends_day`.
    It is also applied between the two windows, so rows dropped there are shuffled only once.
    """
    offsets = {f"{column}_lag{offset}": offset for offset in range(1, depth + 1)}
    keep = lit(True) if keep is None else keep
    day_window = Window.partitionBy(*keys, BLOCK).orderBy(time)
    lagged_df = partition_by_block(df, keys, time).withColumns(
        {
            **{
                name: lag(column, offset).over(day_window)
                for name, offset in offsets.items()
            },
            "_leading": lag(time, depth).over(day_window).isNull(),
            "_trailing": lead(time, depth).over(day_window).isNull(),
            "ends_day": lead(time).over(day_window).isNull(),
        }
    )
    is_boundary = col("_leading") | col("_trailing")
    cross_day_window = Window.partitionBy(
        *keys, when(~is_boundary, col(BLOCK))
    ).orderBy(time)
    lags = {
        name: when(
            col("_leading"), lag(column, offset).over(cross_day_window)
        ).otherwise(col(name))
        for name, offset in offsets.items()
    }
    return (
        lagged_df.where(is_boundary | keep)
        .withColumns(lags)
        .where(keep)
        .drop("_leading", "_trailing")
    )


def _with_neighbour_within(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    reach_seconds: int,
    prefix: str,
    direction: int,
) -> DataFrame:
    """Add lag or lead columns, copying rows near midnight to the adjacent day for exact results."""
    if reach_seconds > _DAY_SECONDS:
        raise ValueError(
            "neighbours can be at most a day away; use with_lags beyond that"
        )
    row_day = day_of(time)
    shifted_day = day_of(col(time) + interval_seconds(direction * reach_seconds))
    days = when(shifted_day == row_day, array(row_day)).otherwise(
        array(row_day, shifted_day)
    )
    day_window = Window.partitionBy(*keys, BLOCK).orderBy(time)
    in_range = F.abs(
        col(time) - lag(time, direction).over(day_window)
    ) <= interval_seconds(reach_seconds)
    neighbours = {
        f"{prefix}_{name}": when(in_range, lag(name, direction).over(day_window))
        for name in columns
    }
    exploded_df = partition_by_block(df.withColumn(BLOCK, explode(days)), keys, time)
    return exploded_df.withColumns(neighbours).where(col(BLOCK) == row_day)
