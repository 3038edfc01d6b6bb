"""Incrementally refresh stored marts without a full rebuild.

Affected hours, days and months are recomputed from their sources and overwritten, never
incremented. Refreshes are therefore idempotent and can be retried after a failure at any point
without double counting.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import day_of, hour_start, month_of, is_on_days
from frostbay.operators.bookkeeping import build_closed_batches
from frostbay.plans.loading.ledger import allocate_all_weighings
from frostbay.plans.warehouse import energy_models
from frostbay.plans.warehouse.batch_models import (
    QUALITY_KEY,
    build_batch_quality,
    build_batch_summary,
)
from frostbay.plans.warehouse.energy_models import PERIOD_KEY
from frostbay.sources.frames import explode_frames
from frostbay.sources.inputs import empty_input, read_days, read_input, read_raw
from frostbay.sources.schemas import BATCHES, FRAMES, SCHEMAS, TELEMETRY
from frostbay.sources.tables import Layout, RowFilter, Table
from frostbay.workspace import materialize, output_folder, run_concurrently

BY_MONTH = Layout({"month": "trunc(to_date(date), 'month')"}, PERIOD_KEY)

_READING_KEY = [*ROOM_KEY_COLUMNS, "datetime"]
_BATCH_KEY = [*ROOM_KEY_COLUMNS, "batch_id", "arrival_ts"]


def energy_mart_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored energy mart from pending logger frames, building it first if needed.

    `outcome` indicates whether a day was `kept` unchanged, `refreshed` or `added`.
    """
    delivery = explode_frames(read_raw(spark, data_dir, FRAMES))
    return refresh_energy_mart(data_dir, delivery, output_folder(spark, out_dir))


def refresh_energy_mart(data_dir: str, delivery: DataFrame, root: str) -> DataFrame:
    """Apply a delivery to the hourly, daily and mart tables under `root` and return the mart.

    `data_dir` holds the recorded telemetry. Once the tables exist, only the delivery's days are
    read from it. Deliveries are also stored under `root`, and a delivered reading replaces all
    earlier readings with the same room and timestamp. The result is therefore the same whether or
    not this or an earlier delivery has already been merged into the recorded telemetry.
    """
    spark = delivery.sparkSession
    (hourly, daily, mart), delivery = run_concurrently(
        spark,
        lambda: _get_or_create_energy_tables(spark, data_dir, root),
        lambda: materialize(delivery),
    )
    affected_keys = delivery.select(
        *ROOM_KEY_COLUMNS, day_of("datetime").alias("date")
    ).distinct()
    dates = sorted(day for (day,) in affected_keys.select("date").distinct().collect())
    partitions = sorted(
        {BY_MONTH.folder({"month": day.replace(day=1)}) for day in dates}
    )
    existing_keys = mart.read_folders(partitions).select(
        *PERIOD_KEY, lit("refreshed").alias("outcome")
    )
    outcomes = affected_keys.join(existing_keys, list(PERIOD_KEY), "left").fillna(
        "added", "outcome"
    )

    def recompute_affected_hours() -> DataFrame:
        all_delivered = _store_and_merge_delivery(delivery, root, partitions)
        readings = read_days(spark, data_dir, TELEMETRY, dates)
        return materialize(
            _aggregate_hourly(
                _get_affected_readings(readings, all_delivered, delivery, dates)
            )
        )

    hourly_updates, affected_days = run_concurrently(
        spark, recompute_affected_hours, lambda: materialize(outcomes)
    )

    hourly.upsert(hourly_updates, PERIOD_KEY, folders=partitions)
    hourly_totals = filter_hours_by_days(hourly.read_folders(partitions), affected_days)
    run_concurrently(
        spark,
        lambda: daily.upsert(
            energy_models.build_energy_daily(hourly_totals),
            PERIOD_KEY,
            affected_days,
            partitions,
        ),
        lambda: mart.upsert(
            energy_models.build_energy_overview_from_totals(hourly_totals),
            PERIOD_KEY,
            affected_days,
            partitions,
        ),
    )
    return (
        mart.read()
        .join(affected_days, list(PERIOD_KEY), "left")
        .fillna("kept", "outcome")
    )


def filter_hours_by_days(hourly: DataFrame, days: DataFrame) -> DataFrame:
    """Filter an hourly table to the room and date combinations in `days`."""
    day_keys = days.select(*ROOM_KEY_COLUMNS, col("date").alias("_day"))
    return hourly.withColumn("_day", day_of("date")).join(
        day_keys, day_keys.columns, "left_semi"
    )


def batch_mart_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate weighings, upsert the batches they close, and refresh the mart's affected months.

    `new_batches` is the number of newly closed batches in each mart row.
    """
    closed_batches = build_closed_batches(allocate_all_weighings(spark, data_dir))
    batches = read_input(spark, data_dir, BATCHES)
    return refresh_quality_mart(batches, closed_batches, output_folder(spark, out_dir))


def refresh_quality_mart(
    history: DataFrame, delivery: DataFrame, root: str
) -> DataFrame:
    """Upsert closed batches into the batch table under `root` and return the refreshed mart.

    Missing tables are initialized from `history`. Batches are attributed to their arrival month,
    so closing a long-held batch updates an old partition.
    """
    spark = history.sparkSession
    initial_mart = build_batch_quality(build_batch_summary(history))
    batches = Table(
        spark,
        f"{root}/batches",
        SCHEMAS[BATCHES],
        Layout({"arrival_month": "trunc(to_date(arrival_ts), 'month')"}, _BATCH_KEY),
    )
    mart = Table(
        spark,
        f"{root}/quality_mart",
        initial_mart.schema,
        Layout({"arrival_month": "month"}, ROOM_KEY_COLUMNS),
    )
    delivery, *_ = run_concurrently(
        spark,
        lambda: materialize(delivery),
        lambda: batches.create_if_absent(history),
        lambda: mart.create_if_absent(initial_mart),
    )

    partitions = batches.folders_of(delivery)
    batches.upsert(delivery, _BATCH_KEY, folders=partitions)
    refreshed = build_batch_quality(
        build_batch_summary(batches.read_folders(partitions))
    )
    mart.publish(mart.draft_merge(refreshed, partitions))

    counts = (
        delivery.withColumn("month", month_of("arrival_ts"))
        .groupBy(*QUALITY_KEY)
        .count()
    )
    mart_df = mart.read()
    join_conditions = [mart_df[name].eqNullSafe(counts[name]) for name in QUALITY_KEY]
    return mart_df.join(counts, join_conditions, "left").select(
        mart_df["*"], coalesce(counts["count"], lit(0)).alias("new_batches")
    )


def _store_and_merge_delivery(
    delivery: DataFrame, root: str, partitions: Sequence[str]
) -> DataFrame:
    """Upsert a delivery and return all delivered readings in its month partitions."""
    layout = Layout({"month": "trunc(to_date(datetime), 'month')"}, _READING_KEY)
    table = Table(
        delivery.sparkSession, f"{root}/delivered_readings", delivery.schema, layout
    )

    def make_key_filter(how: str) -> RowFilter:
        return lambda df: df.join(delivery, _READING_KEY, how)

    stale_partitions = table.folders_holding(make_key_filter("left_semi"), partitions)
    table.publish(
        table.draft_append(delivery, stale_partitions, make_key_filter("left_anti"))
    )
    return table.read_folders(partitions)


def _get_affected_readings(
    readings: DataFrame,
    all_delivered: DataFrame,
    delivery: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Merge recorded and delivered readings for the delivery's hours, preferring delivered ones.

    The `dates` filter is pushed down to both scans, so other days are never shuffled.
    """
    hour = hour_start("datetime").alias("hour")

    def filter_to_affected_hours(df: DataFrame) -> DataFrame:
        with_hour = df.where(is_on_days("datetime", dates)).select("*", hour)
        return with_hour.join(
            delivery.select(*ROOM_KEY_COLUMNS, hour),
            [*ROOM_KEY_COLUMNS, "hour"],
            "left_semi",
        ).drop("hour")

    updates = filter_to_affected_hours(all_delivered)
    return (
        filter_to_affected_hours(readings)
        .join(updates, _READING_KEY, "left_anti")
        .unionByName(updates)
    )


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Compute hourly metrics, keeping the totals needed to recompute daily aggregates."""
    return energy_models.compute_hourly_totals(readings).select(
        "*", *energy_models.climate_metrics(), *energy_models.evaporator_metrics()
    )


def _get_or_create_energy_tables(
    spark: SparkSession, data_dir: str, root: str
) -> tuple[Table, Table, Table]:
    """Return the hourly, daily and mart tables, building missing ones from the recorded readings."""

    def get_or_create_table(name: str, df: DataFrame) -> Table:
        table = Table(spark, f"{root}/{name}", df.schema, BY_MONTH)
        table.create_if_absent(df)
        return table

    schema = _aggregate_hourly(empty_input(spark, TELEMETRY)).schema
    hourly = Table(spark, f"{root}/energy_hourly", schema, BY_MONTH)
    if not hourly.exists():
        hourly.replace(_aggregate_hourly(read_input(spark, data_dir, TELEMETRY)))
    hourly_totals = hourly.read()
    daily, mart = run_concurrently(
        spark,
        lambda: get_or_create_table(
            "energy_daily", energy_models.build_energy_daily(hourly_totals)
        ),
        lambda: get_or_create_table(
            "energy_mart",
            energy_models.build_energy_overview_from_totals(hourly_totals),
        ),
    )
    return hourly, daily, mart
