"""Derive events, batch lifecycles and carry-over states from `fifo.allocate_fifo` movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from frostbay.domain import (
    ARRIVAL,
    DISPATCH_EOD,
    DISPATCH,
    NEGLIGIBLE_KG,
    ROOM_KEY_COLUMNS,
)
from frostbay.functions.clock import day_of, day_start, month_of, next_month_start
from frostbay.functions.values import build_struct, sum_or_zero
from frostbay.operators.fifo import QUEUED
from frostbay.operators.reshape import union_all
from frostbay.operators.windows import preceding_window, cumulative_window
from frostbay.workspace import broadcast_if_small

_BATCH_COLUMNS = (
    "batch_id",
    "arrival_ts",
    "mass_kg_initial",
    "tunnel_exit_temp_c",
    "quality_grade",
)


def build_ledger_events(movements: DataFrame) -> DataFrame:
    """Return one row per arrival, dispatch and end-of-day clear, with its weighing's `seq` and time."""
    return movements.where(col("event_type") != QUEUED).select(
        *ROOM_KEY_COLUMNS,
        "seq",
        "event_type",
        "batch_id",
        "event_ts",
        "mass_kg",
        "quality_grade",
        "tunnel_exit_temp_c",
    )


def build_closed_batches(movements: DataFrame) -> DataFrame:
    """Return one lifecycle row per depleted or cleared batch. Clears do not reduce remaining mass."""
    is_cleared = col("event_type") == DISPATCH_EOD
    remaining_kg = when(is_cleared, col("mass_kg")).otherwise(col("left_kg"))
    return (
        movements.where(col("event_type").isin(DISPATCH, DISPATCH_EOD))
        .groupBy(*ROOM_KEY_COLUMNS, *_BATCH_COLUMNS)
        .agg(
            F.min(remaining_kg).alias("mass_kg_remaining"),
            coalesce(F.min("first_dispatch_ts"), F.min("event_ts")).alias(
                "first_dispatch_ts"
            ),
            F.max("event_ts").alias("final_dispatch_ts"),
            F.min("left_kg").alias("left_kg"),
        )
        .where(col("left_kg") <= NEGLIGIBLE_KG)
        .drop("left_kg")
    )


def compute_final_states(movements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return `rooms` with `next_batch_id` advanced and the `queue` remaining after allocation."""
    event_type = col("event_type")
    batches = movements.groupBy(
        *ROOM_KEY_COLUMNS, *_BATCH_COLUMNS, "first_dispatch_ts", "queue_order"
    ).agg(
        count_if(event_type == ARRIVAL).alias("_arrivals"),
        F.max(when(event_type == QUEUED, col("held_kg"))).alias("held_kg"),
        F.min(when(event_type == DISPATCH, col("event_ts"))).alias("_first"),
    )
    queue_entry = when(isnotnull("held_kg"), _queue_entry(col("_first")))
    states = (
        batches.withColumn("_place", queue_entry)
        .groupBy(*ROOM_KEY_COLUMNS)
        .agg(*_state_aggs())
    )
    return _advance_states(
        rooms.drop("queue").join(states, list(ROOM_KEY_COLUMNS), "left")
    )


def compute_states_at_cutoffs(movements: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Like `compute_final_states`, but at each month end given by `next_start` in `cutoffs`."""
    cutoff_keys = [*ROOM_KEY_COLUMNS, "next_start"]
    arrivals = movements.where(col("event_type") == ARRIVAL).select(
        *ROOM_KEY_COLUMNS,
        next_month_start("booked_on").alias("next_start"),
        lit(1).alias("_arrivals"),
    )
    state_inputs = union_all(
        [_get_queued_batches_at_cutoffs(movements, cutoffs), arrivals]
    )
    states = cutoffs.drop("queue").join(
        state_inputs.groupBy(*cutoff_keys).agg(*_state_aggs()), cutoff_keys, "left"
    )
    cumulative_arrivals = F.sum("_arrivals").over(
        cumulative_window(ROOM_KEY_COLUMNS, "next_start")
    )
    return _advance_states(states.withColumn("_arrivals", cumulative_arrivals))


def _get_queued_batches_at_cutoffs(
    movements: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Return one row per batch and cutoff at which it was still queued."""
    cutoff_bounds = cutoffs.groupBy(*ROOM_KEY_COLUMNS).agg(
        F.min("next_start").alias("_first_cutoff"),
        F.max("next_start").alias("_last_cutoff"),
    )
    first = greatest(next_month_start("_since"), "_first_cutoff")
    last = least(day_start("_until"), "_last_cutoff")
    month_ends = explode(sequence(first, last, expr("INTERVAL 1 MONTH")))
    return (
        _build_overnight_snapshots(movements)
        .where(isnull("_until") | (month_of("_since") < month_of("_until")))
        .join(cutoff_bounds, list(ROOM_KEY_COLUMNS))
        .where(first <= last)
        .select(*ROOM_KEY_COLUMNS, month_ends.alias("next_start"), "_place")
    )


def _build_overnight_snapshots(movements: DataFrame) -> DataFrame:
    """Return batch snapshots valid at each midnight after day `_since`, up to the start of `_until`.

    Batches that fully leave on their arrival day have no snapshot and are dropped before grouping.
    """
    removal_ts = when(col("event_type") != QUEUED, col("event_ts"))
    removals = movements.where(col("event_type") != ARRIVAL).withColumns(
        {
            "_until": day_of(removal_ts),
            "_batch": xxhash64(*ROOM_KEY_COLUMNS, "batch_id"),
        }
    )
    # False positives from hash collisions are dropped by the final filter.
    overnight_hashes = (
        removals.where("_until IS DISTINCT FROM booked_on").select("_batch").distinct()
    )
    daily_removals = (
        removals.join(
            broadcast_if_small(overnight_hashes, row_bytes=8), "_batch", "left_semi"
        )
        .groupBy(
            *ROOM_KEY_COLUMNS,
            *_BATCH_COLUMNS,
            "first_dispatch_ts",
            "booked_on",
            "queue_order",
            "_until",
        )
        .agg(F.max("held_kg").alias("held_kg"), F.min(removal_ts).alias("_first"))
    )
    prior_days_window = preceding_window(
        [*ROOM_KEY_COLUMNS, "batch_id"], asc_nulls_last("_until")
    )
    return daily_removals.select(
        *ROOM_KEY_COLUMNS,
        coalesce(F.max("_until").over(prior_days_window), "booked_on").alias("_since"),
        "_until",
        _queue_entry(F.min("_first").over(prior_days_window)).alias("_place"),
    ).where("_until IS NULL OR _since < _until")


def _queue_entry(first_dispatch: Column) -> Column:
    """Wrap a queued batch in a struct that sorts by queue order."""
    batch = build_struct(
        batch_id="batch_id",
        arrival_ts="arrival_ts",
        mass_kg_initial="mass_kg_initial",
        mass_kg_remaining="held_kg",
        tunnel_exit_temp_c="tunnel_exit_temp_c",
        quality_grade="quality_grade",
        first_dispatch_ts=coalesce("first_dispatch_ts", first_dispatch),
    )
    return build_struct(queue_order="queue_order", batch=batch)


def _state_aggs() -> list[Column]:
    """Return aggregates for the arrival count and the queue.

    The queue is collected into one array to match the saved state. It holds only stock on hand.
    """
    return [
        sum_or_zero("_arrivals").alias("_arrivals"),
        sort_array(collect_list("_place"))["batch"].alias("queue"),
    ]


def _advance_states(states: DataFrame) -> DataFrame:
    updates = {
        "next_batch_id": col("next_batch_id") + coalesce("_arrivals", lit(0)),
        "queue": coalesce("queue", array()),
    }
    return states.withColumns(updates).drop("_arrivals")
