"""Point-in-interval joins that avoid enumerating every matching pair.

A range join costs O(intervals * points) when many intervals overlap. This module indexes time with
a segment tree of aligned nodes, each four times as wide as those one level below. An interval splits
into a few nodes per level and a point lies in one node per level, so the two sides can be
equi-joined on the node. The work is linear in both inputs, regardless of interval length or overlap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from frostbay.functions.clock import day_start, interval_seconds, time_bucket_index
from frostbay.operators.measures import Measure, merge_aggs, partial_aggs
from frostbay.operators.scans import BLOCK, partition_by_block
from frostbay.operators.windows import cumulative_window

_FANOUT = 4
_WIDTHS = tuple(_FANOUT**level for level in range(8))
_NODE_KEY = ("_width", "_node")

# Points are pre-aggregated into one-minute slots. Width 0 marks the individual points in a slot.
_SLOT_SECONDS = 60
_SINGLE_POINTS = 0


def aggregate_segments(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_boundary: Column,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate each key's rows into one row per segment, with `time_col` set to the segment start.

    A segment starts at every row where `is_boundary` is true, and at every midnight.
    """
    block_keys = [*keys, BLOCK]
    latest_boundary = F.max(when(is_boundary, col(time_col))).over(
        cumulative_window(block_keys, time_col)
    )
    segment_start = coalesce(latest_boundary, day_start(BLOCK))
    segmented = partition_by_block(df, keys, time_col).withColumn(
        time_col, segment_start
    )
    return segmented.groupBy(*block_keys, time_col).agg(*partial_aggs(measures))


def aggregate_over_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    time_col: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """For each distinct interval, aggregate `measures` over its key's points in [start, end).

    `points` must have a column for each measure. Measures are null for intervals with no points.
    """
    start, end = (col(name) for name in bounds)
    point_nodes = points.select(
        *keys,
        lit(_SINGLE_POINTS).alias("_width"),
        time_bucket_index(time_col, _SLOT_SECONDS).alias("_node"),
        col(time_col).alias("_time"),
        *measures,
    )
    slots = point_nodes.groupBy(*keys, col("_node").alias("_slot")).agg(
        *merge_aggs(measures)
    )
    summaries = (
        _with_ancestors(slots, "_slot")
        .groupBy(*keys, *_NODE_KEY)
        .agg(*merge_aggs(measures))
    )
    nodes = summaries.unionByName(point_nodes, allowMissingColumns=True).alias("nodes")

    full_slot_ranges = intervals.withColumns(
        {
            "_low": time_bucket_index(start - interval_seconds(1e-6), _SLOT_SECONDS)
            + 1,
            "_high": time_bucket_index(end, _SLOT_SECONDS),
        }
    )
    boundary_slots = array_distinct(array(col("_low") - 1, col("_high")))
    interval_nodes = _with_covering_nodes(
        full_slot_ranges, "_low", "_high", boundary_slots
    ).alias("wanted")

    join_conditions = [
        col(f"wanted.{name}") == col(f"nodes.{name}") for name in (*keys, *_NODE_KEY)
    ]
    in_interval = isnull("_time") | ((start <= col("_time")) & (col("_time") < end))
    return (
        interval_nodes.join(nodes, [*join_conditions, in_interval], "left")
        .where(f"nodes._node IS NOT NULL OR wanted._width = {_SINGLE_POINTS}")
        .groupBy(*[f"wanted.{name}" for name in intervals.columns])
        .agg(*merge_aggs(measures))
    )


def min_over_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    position_col: str,
    bounds: tuple[str, str],
    value_col: str,
) -> DataFrame:
    """For each distinct point, add the minimum `value_col` of the intervals that contain it.

    Positions and bounds are integers, and intervals are half-open: [start, end).
    """
    min_value = F.min(value_col).alias(value_col)
    nodes = (
        _with_covering_nodes(intervals, *bounds)
        .groupBy(*keys, *_NODE_KEY)
        .agg(min_value)
    )
    candidates = _with_ancestors(points, position_col).join(
        nodes, [*keys, *_NODE_KEY], "left"
    )
    return candidates.groupBy(*points.columns).agg(min_value)


def _with_ancestors(points: DataFrame, position_col: str) -> DataFrame:
    levels = points.withColumn("_width", explode(lit(list(_WIDTHS))))
    return levels.withColumn("_node", floor(col(position_col) / col("_width")))


def _with_covering_nodes(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    boundary_slots: Column | None = None,
) -> DataFrame:
    """Explode each interval into the nodes it fully covers, excluding those with a covered parent."""
    width = col("_width")
    start = ceil(col(start_col) / width)
    stop = floor(col(end_col) / width)
    aligned_start = ceil(start / _FANOUT) * _FANOUT
    aligned_stop = floor(stop / _FANOUT) * _FANOUT
    edge_nodes = concat(
        _range_array(start, least(stop, aligned_start)),
        _range_array(greatest(aligned_start, aligned_stop), stop),
    )
    widths = list(_WIDTHS)
    nodes = when(width == widths[-1], _range_array(start, stop)).otherwise(edge_nodes)
    if boundary_slots is not None:
        widths.append(_SINGLE_POINTS)
        nodes = when(width == _SINGLE_POINTS, boundary_slots).otherwise(nodes)
    levels = intervals.withColumn("_width", explode(lit(widths)))
    return levels.withColumn("_node", explode(nodes))


def _range_array(start: Column, stop: Column) -> Column:
    return when(start < stop, sequence(start, stop - 1)).otherwise(array())
