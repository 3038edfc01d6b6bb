"""Reprocess loaded months to include late-arriving weighings or frames."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, max_by, min_by, struct, when

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import next_month_start
from frostbay.operators.dedupe import get_latest_records
from frostbay.operators.reshape import union_all
from frostbay.plans.loading.drops import HOLDING_KEY, monthly_holdings
from frostbay.plans.loading.loader import LOAD_TIME_COLUMNS, MONTHLY, Loader
from frostbay.sources import state
from frostbay.sources.files import Location
from frostbay.sources.inputs import read_if_present
from frostbay.sources.lake import Lake
from frostbay.sources.provenance import is_loaded
from frostbay.sources.schemas import FRAMES, WEIGHINGS
from frostbay.workspace import (
    broadcast_if_small,
    materialize,
    output_folder,
    run_concurrently,
)

# Unique key of each input table that can receive late-arriving rows.
_INPUT_KEYS = {WEIGHINGS: "seq", FRAMES: "frame_id"}


def rerun_loaded_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_dir: str | None = None,
) -> DataFrame:
    """Reprocess the months affected by late input, and report partition totals before and after.

    `out_dir` is a lake that was loaded from `data_dir`, and `late_dir` contains the late-arriving
    weighings, frames or both.
    """
    lake = Lake(spark, output_folder(spark, out_dir))
    if not (
        late_dir and Location.of(spark, late_dir).exists() and lake.states.exists()
    ):
        raise ValueError(
            "a rerun needs a lake that has been loaded, and a folder of late input"
        )
    weighings, frames = (read_if_present(spark, late_dir, name) for name in _INPUT_KEYS)
    totals_before = monthly_holdings(lake, LOAD_TIME_COLUMNS).selectExpr(
        *HOLDING_KEY, "row_count AS rows_before", "control_total AS total_before"
    )
    totals_before = materialize(totals_before)
    rerun(Loader(spark, data_dir, lake, MONTHLY), weighings, frames)
    metric_columns = (
        "rows_before",
        "total_before",
        "row_count",
        "control_total",
        "last_batch_id",
    )
    return (
        union_all([totals_before, monthly_holdings(lake, LOAD_TIME_COLUMNS)])
        .groupBy(*HOLDING_KEY)
        .agg(*[F.max(name).alias(name) for name in metric_columns])
        .fillna(0, ["rows_before", "row_count"])
    )


def rerun(loader: Loader, weighings: DataFrame, frames: DataFrame) -> None:
    """Update the lake as if the late weighings and frames had arrived on time.

    Only rooms with late rows are reprocessed, each from the earliest loaded month affected. The
    late rows are then stored in the lake as input for all later loads and reruns. They are written
    last, so an interrupted rerun can be retried and repeating a completed one is a no-op.
    """
    lake, spark = loader.lake, loader.spark

    def get_new_rows(name: str, rows: DataFrame) -> DataFrame:
        return materialize(
            rows.join(lake.late_input(name).read(), _INPUT_KEYS[name], "left_anti")
        )

    tasks = [
        partial(get_new_rows, name, rows)
        for name, rows in zip(_INPUT_KEYS, (weighings, frames))
    ]
    new_inputs = zip(_INPUT_KEYS, run_concurrently(spark, *tasks))
    if not (
        late_inputs := {name: rows for name, rows in new_inputs if not rows.isEmpty()}
    ):
        return
    loader = replace(loader, late=late_inputs)
    late_rows = union_all(
        rows.withColumnRenamed("minute_ts", "ts") for rows in late_inputs.values()
    )
    periods = materialize(_get_affected_periods(loader, late_rows))
    scoped_loader = replace(
        loader,
        rooms=broadcast_if_small(periods.select(*ROOM_KEY_COLUMNS), row_bytes=100),
    )
    scoped_loader.load(periods, loader.runs_with_input(), save_every_month=True)
    for name, rows in late_inputs.items():
        lake.late_input(name).append(rows)


def build_state_history(loader: Loader) -> DataFrame:
    """Return each room's state history, with `ends_load` marking states saved at the end of a load.

    `month_end` is the end of the load that started from that state, if any. `period_end` is the
    current start of the room's next load, and `saved_at` is the timestamp of its latest snapshot.
    """
    saved_states = state.deduplicate_savepoints(loader.lake.states.scan()).withColumn(
        "ends_load", is_loaded()
    )
    savepoints = get_latest_records(
        union_all([loader.states(resume=False), saved_states]),
        state.SAVEPOINT_KEY,
        ["saved_at"],
    )
    room_window = Window.partitionBy(*ROOM_KEY_COLUMNS)
    load_end = when(col("ends_load"), col("next_start"))
    return savepoints.withColumns(
        {
            "month_end": lead(load_end).over(room_window.orderBy("next_start")),
            "period_end": max_by("next_start", "saved_at").over(room_window),
            "saved_at": F.max("saved_at").over(room_window),
        }
    )


def _get_affected_periods(loader: Loader, late_rows: DataFrame) -> DataFrame:
    """Return each affected room's period to reload, from its first affected month to its next load."""
    month_start = expr("greatest(next_start, month_end - INTERVAL 1 MONTH)")
    loaded_months = build_state_history(loader).withColumn("next_start", month_start)
    late_months = late_rows.groupBy(
        *ROOM_KEY_COLUMNS, next_month_start("ts").alias("month_end")
    )
    period = struct("next_start", "period_end", "saved_at", "next_batch_id", "queue")
    return (
        loaded_months.join(
            late_months.agg(F.max("ts").alias("ts")), [*ROOM_KEY_COLUMNS, "month_end"]
        )
        .where("ts >= next_start")
        .groupBy(*ROOM_KEY_COLUMNS)
        .agg(min_by(period, "next_start").alias("period"))
        .select(*ROOM_KEY_COLUMNS, "period.*")
    )
