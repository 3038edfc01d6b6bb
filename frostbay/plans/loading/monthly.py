"""Monthly loads: incremental load, backfill and scheduled month-end close."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from frostbay.domain import DISPATCH_EOD, ROOM_KEY_COLUMNS
from frostbay.functions.clock import (
    following_month,
    month_of,
    next_month_start,
    timestamp_literal,
)
from frostbay.functions.values import map_code_to_label, sum_or_zero
from frostbay.plans.loading.backfill import backfill, row_count_aggs
from frostbay.plans.loading.loader import MONTHLY, Loader, in_periods
from frostbay.sources import state
from frostbay.sources.inputs import read_input
from frostbay.sources.lake import Lake
from frostbay.sources.payloads import (
    FIRST_WEATHER_DAY,
    get_latest_hours,
    get_invalid_payloads,
    explode_payloads,
)
from frostbay.sources.provenance import LOAD, is_loaded, no_rows, with_writer
from frostbay.sources.schemas import (
    PAYLOADS,
    RAW_TABLES,
    SOIL_DEFAULTS,
    WEATHER,
    WEIGHINGS,
)
from frostbay.workspace import output_folder, run_concurrently


def monthly_load_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fruit: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Load each room from its `next_start` to the end of that month, and summarize the load.

    Running again with the same `out_dir` loads the following month. With `resume=False`, the run
    uses only the states in `data_dir`, which reloads that month and overwrites its rows.
    Subsequent runs resume from there.
    """
    loader = Loader(
        spark, data_dir, Lake(spark, output_folder(spark, out_dir)), MONTHLY, fruit
    )
    states, _ = run_concurrently(
        spark, lambda: loader.states(resume), loader.quarantine_saves
    )
    periods = states.withColumn("period_end", next_month_start("next_start"))
    runs = loader.load(periods)

    row_counts = (
        in_periods(loader.landed(runs), periods, "ts")
        .groupBy(*ROOM_KEY_COLUMNS)
        .agg(*row_count_aggs())
    )
    report = periods.selectExpr(*ROOM_KEY_COLUMNS, "next_start AS period_start").join(
        row_counts, [*ROOM_KEY_COLUMNS], "left"
    )
    return _with_saved_state(report.fillna(0), "period_start", loader.lake)


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fruit: str | None = None,
    last_month: date | None = None,
    months_per_step: int = 12,
) -> DataFrame:
    """Load all pending months in order, and report totals and closing state per room and month.

    Each month continues from the previous month's queue and batch ID sequence. Restarting with
    the same `out_dir` resumes at the first month without a saved state.
    """
    loader = Loader(
        spark, data_dir, Lake(spark, output_folder(spark, out_dir)), MONTHLY, fruit
    )
    activity = backfill(
        loader, last_month and last_month.replace(day=1), months_per_step
    ).activity
    cleared_kg = sum_or_zero(when(col("event_type") == DISPATCH_EOD, col("mass_kg")))
    monthly_totals = activity.groupBy(
        *ROOM_KEY_COLUMNS, month_of("ts").alias("month")
    ).agg(*row_count_aggs(), cleared_kg.alias("cleared_kg"))
    return _with_saved_state(monthly_totals, "month", loader.lake).drop("next_start")


def scheduled_month_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_date: date | None = None,
) -> DataFrame:
    """Load the month before `trigger_date` into all four raw tables, and summarize them by plant.

    Defaults to the month of the earliest pending weighing. Rooms that are behind skip ahead to
    that month, and rooms already past it are left unchanged, so the job is idempotent.
    """
    loader = Loader(
        spark, data_dir, Lake(spark, output_folder(spark, out_dir)), MONTHLY
    )
    month = _month_to_close(loader, trigger_date)
    if month < FIRST_WEATHER_DAY:
        raise ValueError(
            f"cannot close {month:%Y-%m}: weather begins on {FIRST_WEATHER_DAY}"
        )

    def load_rooms() -> None:
        period_bounds = {
            "next_start": greatest("next_start", timestamp_literal(month)),
            "period_end": timestamp_literal(following_month(month)),
        }
        loader.load(loader.states().withColumns(period_bounds))

    payloads = read_input(spark, data_dir, PAYLOADS)
    weather, *_ = run_concurrently(
        spark,
        lambda: _load_weather(loader, payloads, month),
        load_rooms,
        loader.quarantine_saves,
        lambda: loader.lake.quarantine(
            PAYLOADS, get_invalid_payloads(payloads), "payload_id"
        ),
    )
    loaded = loader.landed([month]).unionByName(
        weather.selectExpr("plant_id", f"'{WEATHER}' AS raw_table", "datetime AS ts"),
        allowMissingColumns=True,
    )
    short_names = {name: name.removesuffix("_ext") for name in RAW_TABLES}
    return (
        loaded.groupBy("raw_table", "plant_id")
        .agg(
            month_of(timestamp_literal(month)).alias("month"),
            count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("raw_table", map_code_to_label(col("raw_table"), short_names))
    )


def _month_to_close(loader: Loader, trigger_date: date | None) -> date:
    if trigger_date is None:
        earliest_month = loader.read(WEIGHINGS).agg(month_of(F.min("ts"))).first()[0]
        if earliest_month is not None:
            return earliest_month
        trigger_date = date.today()
    return (date(trigger_date.year, trigger_date.month, 1) - timedelta(days=1)).replace(
        day=1
    )


def _load_weather(loader: Loader, payloads: DataFrame, month: date) -> DataFrame:
    """Upsert hourly weather into the month's partition and return all of its loaded rows."""
    hourly_weather = explode_payloads(
        payloads, read_input(loader.spark, loader.data_dir, SOIL_DEFAULTS)
    )
    latest_weather = get_latest_hours(
        hourly_weather.where(month_of("datetime") == str(month))
    )
    table = loader.lake.traced(WEATHER, Lake.monthly_drops)
    partitions = [table.drops.layout.folder({"month": month})]
    updates = with_writer(latest_weather, LOAD, month_of("datetime"))
    table.drops.publish(
        table.draft_load(updates, partitions, own=no_rows, expected=partitions)
    )
    return table.drops.scan(partitions).where(is_loaded())


def _with_saved_state(report: DataFrame, month_column: str, lake: Lake) -> DataFrame:
    """Add metrics from the month-end state snapshot for each row's `month_column`."""
    return (
        report.withColumn("next_start", next_month_start(month_column))
        .join(
            state.get_state_history(lake.saves()),
            [*ROOM_KEY_COLUMNS, "next_start"],
            "left",
        )
        .select(*report.columns, "next_start", "next_batch_id", *state.queue_metrics())
    )
