"""Append-only hourly aggregates for consumers that cannot handle corrections.

Timestamps are local and loggers lag by different amounts, so there is no global watermark: an
hourly window closes once its room's event-time clock is far enough past it. A bad timestamp must
not advance that clock, or all subsequent readings would be treated as late. Future-dated readings
are therefore quarantined, and a reading far ahead of all others advances the clock only after
another reading confirms it.

Every reading ends up in exactly one place: a published window, an open window in the state, the
late readings table, or the future readings table.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import hour_start, is_on_days, timestamp_literal
from frostbay.operators.reshape import union_all
from frostbay.plans.warehouse.energy_models import (
    PERIOD_KEY,
    climate_metrics,
    compute_hourly_totals,
)
from frostbay.sources.inputs import table_path
from frostbay.sources.schemas import TELEMETRY
from frostbay.streaming.drops import MicroBatch, TelemetryFileSource
from frostbay.streaming.runner import (
    read_output,
    read_previous_state,
    write_micro_batch,
)
from frostbay.workspace import materialize, output_folder

CLOSED = "closed_hours"
LATE = "late_readings"
FUTURE = "future_readings"

# No time zone is this far ahead of UTC.
MAX_CLOCK_LEAD = timedelta(days=1)
# A reading advances its room's clock only if it follows an earlier one within this interval.
MAX_CLOCK_JUMP = "INTERVAL 1 DAY"


def start_closed_hours(
    source: TelemetryFileSource,
    root: str,
    allowed_lateness: str = "15 minutes",
    keep_running: bool = False,
) -> StreamingQuery:
    """Append each hourly window once, when its room's clock is `allowed_lateness` past its end."""

    def process_batch(micro_batch: MicroBatch) -> None:
        readings = micro_batch.readings
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        is_valid_time = col("datetime") <= timestamp_literal(now + MAX_CLOCK_LEAD)
        previous_state = read_previous_state(
            readings.sparkSession, root, CLOSED, micro_batch.number
        )
        valid_batch = micro_batch._replace(readings=readings.where(is_valid_time))
        outputs = zip(
            (CLOSED, LATE, f"{CLOSED}_state"),
            close_hours(valid_batch, previous_state, allowed_lateness),
        )
        quarantined = {FUTURE: readings.where(~is_valid_time)}
        write_micro_batch(root, micro_batch.number, dict(outputs) | quarantined)

    return source.start(root, CLOSED, process_batch, keep_running)


def close_hours(
    micro_batch: MicroBatch, state: DataFrame | None, allowed_lateness: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the newly closed windows, late readings and updated state for a micro-batch.

    The state holds the totals of open windows, plus one row per room with a null `date` that stores
    the room's event-time clock in `newest`. A late reading is flagged `is_restated` if it came from
    a rewritten source file, in which case the published window may already include it.
    """
    is_closed = expr(
        f"(date + INTERVAL 1 HOUR + INTERVAL '{allowed_lateness}' <= clock) IS TRUE"
    )
    time_bounds = F.min("datetime").alias("oldest"), F.max("datetime").alias("newest")
    totals = compute_hourly_totals(micro_batch.readings, *time_bounds)
    state = totals.limit(0) if state is None else state
    clocks = state.where("date IS NULL").select(
        *ROOM_KEY_COLUMNS, col("newest").alias("clock")
    )
    flagged_totals = materialize(
        totals.join(clocks, list(ROOM_KEY_COLUMNS), "left").withColumn(
            "is_late", is_closed
        )
    )

    retained_state = state.where(
        isnull("date") | ~is_on_days("date", micro_batch.restated_days)
    )
    sum_columns = [
        name for name in totals.columns if name not in (*PERIOD_KEY, "oldest", "newest")
    ]
    merged_totals = (
        union_all(
            [
                retained_state,
                flagged_totals.where("NOT is_late").select(*totals.columns),
            ]
        )
        .groupBy(*PERIOD_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.min("oldest").alias("oldest"),
            F.max("newest").alias("newest"),
        )
        .withColumn("clock", when(_is_plausible_event_time(), col("newest")))
        .withColumn("clock", F.max("clock").over(Window.partitionBy(*ROOM_KEY_COLUMNS)))
    )
    late_readings = (
        micro_batch.readings.select("*", hour_start("datetime").alias("date"))
        .join(flagged_totals.where("is_late"), list(PERIOD_KEY), "left_semi")
        .withColumn("is_restated", is_on_days("date", micro_batch.restated_days))
    )
    updated_clocks = merged_totals.groupBy(*ROOM_KEY_COLUMNS).agg(
        F.max("clock").alias("newest")
    )
    open_windows = merged_totals.where(isnotnull("date") & ~is_closed).select(
        *totals.columns
    )
    return (
        _select_output_columns(merged_totals.where(is_closed)),
        late_readings,
        union_all([open_windows, updated_clocks]),
    )


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed_lateness: str = "15 minutes",
    keep_running: bool = False,
) -> DataFrame:
    """Publish each room's hourly windows exactly once, as soon as its readings close them."""
    root = output_folder(spark, out_dir)
    source = TelemetryFileSource(spark, table_path(data_dir, TELEMETRY))
    start_closed_hours(source, root, allowed_lateness, keep_running).awaitTermination()
    return read_output(
        spark,
        root,
        CLOSED,
        _select_output_columns(compute_hourly_totals(source.no_readings())).schema,
    )


def _is_plausible_event_time() -> Column:
    """Check whether `newest` is the room's stored clock or closely follows an earlier timestamp."""
    previous_time = (
        f"lag(newest) OVER (PARTITION BY {', '.join(ROOM_KEY_COLUMNS)} ORDER BY newest)"
    )
    return expr(
        f"date IS NULL OR oldest < newest OR oldest - {previous_time} <= {MAX_CLOCK_JUMP}"
    )


def _select_output_columns(totals: DataFrame) -> DataFrame:
    return totals.select(*PERIOD_KEY, "readings", *climate_metrics())
