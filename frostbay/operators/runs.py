"""Find runs of consecutive rows sharing a label (gaps and islands), across days and months."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, when

from frostbay.functions.clock import interval_seconds
from frostbay.functions.values import build_struct
from frostbay.operators.measures import Measure, merge_aggs, partial_aggs
from frostbay.operators.reshape import explode_structs
from frostbay.operators.scans import BLOCK, partition_by_block
from frostbay.operators.windows import cumulative_window


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    labels: Mapping[str, Column],
    max_gap_seconds: int,
    measures: Mapping[str, Measure] | None = None,
    min_rows: int = 1,
) -> DataFrame:
    """Return one row per maximal run of a key's rows where a label is constant and non-null.

    Consecutive rows in a run are at most `max_gap_seconds` apart, which must be under a day.
    The result has the keys, the label's name as `series` and its value as `label`, `start_ts`,
    `end_ts`, `instants` and the `measures`.

    Runs are first found per key and day, for all labels in one sort. Only a day's first and last
    fragments can cross a day boundary, so only those are merged in a per-key window.
    """
    measures = {"instants": Measure(F.sum, lit(1)), **(measures or {})}
    max_gap = interval_seconds(max_gap_seconds)
    fragments_df = (
        _assign_fragments(
            partition_by_block(df, keys, time), keys, time, labels, max_gap, min_rows
        )
        .groupBy(*keys, BLOCK, "series", "_start")
        .agg(
            *[F.max(name).alias(name) for name in ("label", "_opens_day", "_ends_day")],
            F.max(time).alias("end_ts"),
            *partial_aggs(measures),
        )
    )
    return _merge_fragments(fragments_df, keys, max_gap, measures, min_rows)


def _merge_fragments(
    fragments: DataFrame,
    keys: Sequence[str],
    max_gap: Column,
    measures: Mapping[str, Measure],
    min_rows: int,
) -> DataFrame:
    """Merge day-boundary fragments per key and series; other fragments stay partitioned by day."""
    is_boundary = expr("_opens_day OR _ends_day")
    has_min_rows = col("instants") >= min_rows
    partition_cols = [*keys, "series", "_lane"]
    merge_window = Window.partitionBy(*partition_cols).orderBy("_start")
    continues_run = (
        col("_opens_day")
        & lag("_ends_day").over(merge_window)
        & (col("label") == lag("label").over(merge_window))
        & (col("_start") - lag("end_ts").over(merge_window) <= max_gap)
    )
    return (
        fragments.where(is_boundary | has_min_rows)
        .withColumn("_lane", when(~is_boundary, col(BLOCK)))
        .withColumn("_continues", continues_run)
        .withColumn("start_ts", _run_start("_continues", partition_cols, "_start"))
        .groupBy(*partition_cols, "start_ts")
        .agg(
            F.max("label").alias("label"),
            F.max("end_ts").alias("end_ts"),
            *merge_aggs(measures),
        )
        .where(has_min_rows)
        .drop("_lane")
    )


def _assign_fragments(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    labels: Mapping[str, Column],
    max_gap: Column,
    min_rows: int,
) -> DataFrame:
    """Return each (row, label) pair that may belong to a run, with the `_start` of its fragment."""
    block_keys = [*keys, BLOCK]
    day_window = Window.partitionBy(*block_keys).orderBy(time)
    flags = {
        "_close": col(time) - lag(time).over(day_window) <= max_gap,
        "_opens_day": lag(time).over(day_window).isNull(),
        "_ends_day": lead(time).over(day_window).isNull(),
    }
    start_cols = {}
    candidate_filters = []
    label_structs = []
    for name, label in labels.items():
        flags[f"_{name}_repeats"] = label == lag(label).over(day_window)
        start_cols[f"_{name}_start"] = _run_start(
            f"_close AND _{name}_repeats", block_keys, time
        )
        is_candidate = label.isNotNull()
        if min_rows > 1:
            flags[f"_{name}_recurs"] = label == lead(label).over(day_window)
            is_candidate &= expr(
                f"_{name}_repeats OR _{name}_recurs OR _opens_day OR _ends_day"
            )
        label_struct = build_struct(
            series=lit(name), label=label, _start=f"_{name}_start"
        )
        candidate_filters.append(is_candidate)
        label_structs.append(when(is_candidate, label_struct))
    flagged_df = (
        df.withColumns(flags)
        .where(reduce(or_, candidate_filters))
        .withColumns(start_cols)
    )
    return explode_structs(
        flagged_df, [*df.columns, "_opens_day", "_ends_day"], label_structs
    )


def _run_start(continues_sql: str, partition_cols: Sequence[str], time: str) -> Column:
    return F.max(expr(f"if({continues_sql}, NULL, {time})")).over(
        cumulative_window(partition_cols, time)
    )
