"""Report the provenance of a lake's rows and roll back incorrect loads."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, min_by, struct

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import timestamp_literal
from frostbay.functions.values import sum_or_zero
from frostbay.operators.reshape import union_all
from frostbay.plans.loading.drops import HOLDING_KEY, narrow_rows
from frostbay.plans.loading.loader import LOAD_TIME_COLUMNS, MONTHLY, Loader
from frostbay.plans.loading.rerun import build_state_history
from frostbay.sources import state
from frostbay.sources.lake import Lake
from frostbay.sources.provenance import LOAD, WRITER_COLUMN, is_loaded, with_writer
from frostbay.workspace import materialize, output_folder, run_concurrently


def trace_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a lake's readings, events and batches by room, month and writer.

    `displaced_rows` counts rows kept in the side table because a newer row has the same key. For
    the null writer, the two counts sum to the number of imported rows, unless a merge replaced some.
    """
    lake = Lake(spark, data_dir)
    tables = {name: lake.traced(name, Lake.monthly_drops) for name in LOAD_TIME_COLUMNS}
    current = narrow_rows(
        {name: table.drops.scan() for name, table in tables.items()}, WRITER_COLUMN
    )
    displaced = narrow_rows(
        {name: table.still_displaced() for name, table in tables.items()}, WRITER_COLUMN
    )
    return (
        union_all(
            [current.withColumn("is_current", lit(True)), displaced.drop("control")]
        )
        .groupBy(*HOLDING_KEY, WRITER_COLUMN)
        .agg(
            count("is_current").alias("row_count"),
            count_if(isnull("is_current")).alias("displaced_rows"),
            F.sum("control").alias("control_total"),
        )
    )


def roll_back_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: date | None = None,
    plant: str | None = None,
    fruit: str | None = None,
) -> DataFrame:
    """Roll back all loads from `first_month` onward, and report row counts before and after.

    `out_dir` is a lake that was loaded monthly from `data_dir`. The next load resumes at the
    rolled-back months, using the input available at that time. `plant` and `fruit` restrict the
    rollback to matching rooms. Weather data is not tied to a room and is left unchanged.
    """
    lake = Lake(spark, output_folder(spark, out_dir))
    if first_month is None or not lake.states.exists():
        raise ValueError(
            "a rollback needs a lake that has been loaded, and a first month to undo"
        )
    room_filter = lit(True)
    for column, value in zip(ROOM_KEY_COLUMNS, (plant, fruit)):
        room_filter = (
            room_filter if value is None else room_filter & (col(column) == value)
        )

    group_key = (*HOLDING_KEY, WRITER_COLUMN)
    writer_counts = trace_writers(spark, lake.root)
    counts_before = materialize(
        writer_counts.selectExpr(*group_key, "row_count AS rows_before")
    )
    roll_back(
        Loader(spark, data_dir, lake, MONTHLY), first_month.replace(day=1), room_filter
    )
    count_aggs = [
        sum_or_zero(name).alias(name)
        for name in ("rows_before", "row_count", "displaced_rows")
    ]
    combined = union_all([counts_before, trace_writers(spark, lake.root)])
    return combined.groupBy(*group_key).agg(
        *count_aggs, F.sum("control_total").alias("control_total")
    )


def roll_back(loader: Loader, first_month: date, room_filter: Column) -> None:
    """Revert the loads from `first_month` onward for rooms matching `room_filter`.

    Loaded rows are deleted and the rows they displaced are restored. Earlier partitions are read
    only to restore such rows into them. States are reverted first, so an interruption never leaves
    a state ahead of its data, and either a retry or the next load completes the change.
    """
    lake = loader.lake
    cutoff = timestamp_literal(first_month)

    def stage_rollback(name: str, time_column: str) -> str:
        table = lake.traced(name, loader.cadence.drops, time_column)
        should_delete = is_loaded() & room_filter & (col(time_column) >= cutoff)
        partitions = table.drops.stored_folders([table.drops.layout.pattern])
        return table.draft_load(
            table.drops.scan([]),
            [
                path
                for path in partitions
                if path.rpartition("=")[2] >= str(first_month)
            ],
            own=lambda rows, how: rows.where(
                should_delete if how == "left_semi" else ~should_delete
            ),
        )

    snapshots, *versions = run_concurrently(
        loader.spark,
        lambda: materialize(
            _build_rollback_snapshots(
                build_state_history(loader).where(room_filter), cutoff
            )
        ),
        *[
            partial(stage_rollback, name, time_column)
            for name, time_column in LOAD_TIME_COLUMNS.items()
        ],
    )
    if not snapshots.isEmpty():
        lake.states.append(snapshots)
    for name, version in zip(LOAD_TIME_COLUMNS, versions):
        loader.drops(name).publish(version)


def _build_rollback_snapshots(state_history: DataFrame, cutoff: Column) -> DataFrame:
    """Build a new snapshot of each room's state before its first load ending after `cutoff`.

    A state saved at the end of a load keeps that load as its writer, since its month stays loaded.
    """
    savepoint = struct(
        "next_start", "next_batch_id", "queue", "ends_load", "period_end", "saved_at"
    )
    states_by_room = state_history.where(col("month_end") > cutoff).groupBy(
        *ROOM_KEY_COLUMNS
    )
    earliest_states = states_by_room.agg(
        min_by(savepoint, "next_start").alias("point")
    ).select(*ROOM_KEY_COLUMNS, "point.*")
    target_states = earliest_states.where("next_start < period_end")
    load_states, other_states = (
        target_states.where(f"ends_load {predicate}")
        for predicate in ("IS TRUE", "IS NOT TRUE")
    )
    return union_all(
        [
            with_writer(state.serialize_states(load_states), LOAD),
            state.serialize_states(other_states),
        ]
    )
