"""Cumulative and preceding window frames for running aggregates, in the Column API and in SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def window_sql(partition_cols: Sequence[str], *order_cols: str) -> str:
    """Build a SQL window spec. Append `CUMULATIVE_FRAME` or `PRECEDING_FRAME` if needed."""
    return f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)}"


def cumulative_window(
    partition_cols: Sequence[str], *order_cols: str | Column
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def preceding_window(
    partition_cols: Sequence[str], *order_cols: str | Column
) -> WindowSpec:
    """Return a window from the start of the partition through the previous row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
