"""Allocate all pending weighings in a single run, and compute the opening and closing states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, posexplode_outer, when

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import next_month_start
from frostbay.operators import bookkeeping, fifo
from frostbay.sources import state
from frostbay.sources.inputs import read_input
from frostbay.sources.lake import Lake
from frostbay.sources.schemas import BATCHES, EVENTS, SCHEMAS, STATES, WEIGHINGS
from frostbay.sources.tables import store
from frostbay.workspace import materialize, output_folder, run_concurrently


def load_opening_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening state of every room that has a state snapshot or a weighing."""
    snapshots = read_input(spark, data_dir, STATES)
    return state.restore_states(snapshots, read_input(spark, data_dir, WEIGHINGS))


def allocate_all_weighings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run FIFO allocation from each room's saved state. Only its last day is left uncleared."""
    return fifo.allocate_fifo(
        read_input(spark, data_dir, WEIGHINGS), load_opening_states(spark, data_dir)
    )


def run_state_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the opening state for each room's next load, one row per carried-over batch.

    A room without batches has a single row at `queue_pos` 0. Unreadable snapshots are quarantined,
    and an initial snapshot is written for each room without a valid one.
    """
    lake = Lake(spark, output_folder(spark, out_dir))
    snapshots = read_input(spark, data_dir, STATES)

    def restore_and_initialise() -> DataFrame:
        states = materialize(load_opening_states(spark, data_dir))
        unsaved_states = states.where(isnull("save_id")).join(
            lake.saves(), list(ROOM_KEY_COLUMNS), "left_anti"
        )
        lake.states.append(state.serialize_states(unsaved_states))
        return states

    restored_states, _ = run_concurrently(
        spark,
        restore_and_initialise,
        lambda: lake.quarantine(STATES, state.get_invalid_saves(snapshots), "save_id"),
    )
    return restored_states.select(
        "*", posexplode_outer("queue").alias("index", "batch")
    ).select(
        *ROOM_KEY_COLUMNS,
        coalesce(col("index") + 1, lit(0)).alias("queue_pos"),
        "save_id",
        "next_start",
        "next_batch_id",
        "batch.*",
    )


def fifo_ledger_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate dispatched mass to batches in FIFO order and write the resulting event ledger.

    The returned events also include the `seq` of their source weighing.
    """
    events = materialize(
        bookkeeping.build_ledger_events(allocate_all_weighings(spark, data_dir))
    )
    store(
        events.select(*SCHEMAS[EVENTS].names),
        f"{output_folder(spark, out_dir)}/booked_events",
    )
    return events


def fifo_closed_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate the weighings and write one lifecycle row per batch that they close."""
    closed_batches = bookkeeping.build_closed_batches(
        allocate_all_weighings(spark, data_dir)
    )
    path = f"{output_folder(spark, out_dir)}/closed_batches"
    return store(closed_batches.select(*SCHEMAS[BATCHES].names), path)


def run_state_save(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate the weighings and save each room's opening state for the next month."""
    weighings = read_input(spark, data_dir, WEIGHINGS)
    last_weighing_times = weighings.groupBy(*ROOM_KEY_COLUMNS).agg(
        F.max("ts").alias("last_ts")
    )
    saved_states = state.restore_states(read_input(spark, data_dir, STATES))
    opening_states = materialize(
        state.fill_initial_state(
            saved_states.join(last_weighing_times, list(ROOM_KEY_COLUMNS), "full")
        )
    )
    processed_until = when(
        col("last_ts") >= col("next_start"), next_month_start("last_ts")
    )
    cutoffs = opening_states.withColumn(
        "next_start", coalesce(processed_until, "next_start")
    )
    closing_states = materialize(
        bookkeeping.compute_final_states(
            fifo.allocate_fifo(weighings, opening_states), cutoffs
        )
    )
    Lake(spark, output_folder(spark, out_dir)).states.append(
        state.serialize_states(closing_states)
    )
    return closing_states.select(
        *ROOM_KEY_COLUMNS,
        "next_start",
        "next_batch_id",
        *state.queue_metrics(),
        state.queue_ids(),
        state.state_json().alias("state_json"),
    )
