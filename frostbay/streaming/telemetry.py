"""Incrementally update the staging, hourly and mart tables from a telemetry stream.

A logger can be offline for weeks and its late readings must still count, so the hourly and mart
streams have no watermark. To avoid an unbounded state store, they use the stored hourly table as
their state, and each micro-batch reads and rewrites only the day partitions it affects.
When a source partition is overwritten, its days are replaced instead of added to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import day_of
from frostbay.plans.warehouse import energy_models
from frostbay.plans.warehouse.energy_models import PERIOD_KEY
from frostbay.plans.warehouse.incremental import BY_MONTH, filter_hours_by_days
from frostbay.plans.warehouse.staging import STAGED_TELEMETRY
from frostbay.sources.inputs import table_path
from frostbay.sources.schemas import TELEMETRY
from frostbay.sources.tables import Layout, Table
from frostbay.streaming.drops import MicroBatch, TelemetryFileSource
from frostbay.streaming.staging import stage_micro_batch
from frostbay.workspace import materialize, output_folder

STAGED = "live_telemetry"
HOURLY = "live_hourly"
MART = "live_energy_mart"

_DAILY_LAYOUT = Layout({"day": "to_date(date)"}, PERIOD_KEY)


def start_staging(
    source: TelemetryFileSource, root: str, keep_running: bool = False
) -> StreamingQuery:
    """Append each micro-batch to the staging table, skipping any that are already committed."""

    def process_batch(micro_batch: MicroBatch) -> None:
        stage_micro_batch(
            staging_table(micro_batch.readings.sparkSession, root), micro_batch
        )

    return source.start(root, STAGED, process_batch, keep_running)


def start_hourly(
    source: TelemetryFileSource, root: str, keep_running: bool = False
) -> StreamingQuery:
    """Upsert the hourly aggregates affected by each micro-batch."""

    def process_batch(micro_batch: MicroBatch) -> None:
        merge_hourly_totals(
            micro_batch, hourly_table(micro_batch.readings, f"{root}/{HOURLY}")
        )

    return source.start(root, HOURLY, process_batch, keep_running)


def start_energy_mart(
    source: TelemetryFileSource, root: str, keep_running: bool = False
) -> StreamingQuery:
    """Recompute the days affected by each micro-batch, and update, insert or delete their rows."""

    def process_batch(micro_batch: MicroBatch) -> None:
        hourly = hourly_table(micro_batch.readings, f"{root}/{MART}_hours")
        mart = mart_table(micro_batch.readings, root)
        batch_totals_df, partitions = merge_hourly_totals(micro_batch, hourly)
        affected_days_df = batch_totals_df.select(
            *ROOM_KEY_COLUMNS, day_of("date").alias("date")
        )
        if micro_batch.restated_days and mart.exists():
            existing_df = mart.read(col("date").isin(micro_batch.restated_days))
            affected_days_df = affected_days_df.unionByName(
                existing_df.select(*PERIOD_KEY)
            )
        updates_df = energy_models.build_energy_overview_from_totals(
            filter_hours_by_days(hourly.read_folders(partitions), affected_days_df)
        )
        mart.upsert(updates_df, PERIOD_KEY, stale=affected_days_df)

    return source.start(root, MART, process_batch, keep_running)


def staging_table(spark: SparkSession, root: str) -> Table:
    """Return the telemetry staging table."""
    return STAGED_TELEMETRY.table(spark, f"{root}/{STAGED}")


def hourly_table(readings_df: DataFrame, path: str) -> Table:
    """Return the table of hourly metrics, totals and last-modified batch IDs (`last_delivery`)."""
    schema = _with_climate_metrics(_aggregate_micro_batch(readings_df, 0)).schema
    return Table(readings_df.sparkSession, path, schema, _DAILY_LAYOUT)


def mart_table(readings_df: DataFrame, root: str) -> Table:
    """Return the energy mart table."""
    schema = energy_models.build_energy_overview_from_totals(
        energy_models.compute_hourly_totals(readings_df)
    ).schema
    return Table(readings_df.sparkSession, f"{root}/{MART}", schema, BY_MONTH)


def merge_hourly_totals(
    micro_batch: MicroBatch, hourly: Table
) -> tuple[DataFrame, list[str]]:
    """Merge a micro-batch into the hourly table; return its totals and the affected partitions.

    Hours already updated by this batch ID or a later one are skipped, so replays are idempotent.
    """
    batch_totals_df = materialize(
        _aggregate_micro_batch(micro_batch.readings, micro_batch.number)
    )
    restated_partitions = [
        _DAILY_LAYOUT.matching(day=day) for day in micro_batch.restated_days
    ]
    incremental_partitions = [
        name
        for name in hourly.folders_of(batch_totals_df)
        if name not in restated_partitions
    ]
    partitions = [*incremental_partitions, *restated_partitions]
    merged_df = batch_totals_df
    if hourly.exists():
        existing_df = hourly.read_folders(incremental_partitions).select(
            *batch_totals_df.columns
        )
        applied_df = existing_df.where(col("last_delivery") >= micro_batch.number)
        sum_columns = [
            name
            for name in batch_totals_df.columns
            if name not in (*PERIOD_KEY, "last_delivery")
        ]
        merged_df = (
            existing_df.unionByName(
                batch_totals_df.join(applied_df, list(PERIOD_KEY), "left_anti")
            )
            .groupBy(*PERIOD_KEY)
            .agg(
                *[F.sum(name).alias(name) for name in sum_columns],
                F.max("last_delivery").alias("last_delivery"),
            )
        )
    hourly.publish(hourly.draft_merge(_with_climate_metrics(merged_df), partitions))
    return batch_totals_df, partitions


def stream_telemetry_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_delivery: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Stage unprocessed telemetry files, and summarise the staging table by room and day."""
    root = output_folder(spark, out_dir)
    source = _build_telemetry_source(spark, data_dir, files_per_delivery)
    start_staging(source, root, keep_running).awaitTermination()
    return (
        staging_table(spark, root)
        .read()
        .groupBy(*ROOM_KEY_COLUMNS, day_of("datetime").alias("date"))
        .agg(
            count("*").alias("row_count"),
            count("w_compressor_kw").alias("power_count"),
            F.sum("w_compressor_kw").alias("power_sum_kw"),
            F.min("datetime").alias("first_ts"),
            F.max("datetime").alias("last_ts"),
        )
    )


def stream_telemetry_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_delivery: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Update the hourly climate, energy and duty cycle table from unprocessed files."""
    root = output_folder(spark, out_dir)
    source = _build_telemetry_source(spark, data_dir, files_per_delivery)
    start_hourly(source, root, keep_running).awaitTermination()
    hourly_df = hourly_table(source.no_readings(), f"{root}/{HOURLY}").read()
    return hourly_df.select(*PERIOD_KEY, "readings", *energy_models.climate_metrics())


def stream_energy_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_delivery: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Update the daily energy mart, recomputing any days with late-arriving readings."""
    root = output_folder(spark, out_dir)
    source = _build_telemetry_source(spark, data_dir, files_per_delivery)
    start_energy_mart(source, root, keep_running).awaitTermination()
    return mart_table(source.no_readings(), root).read()


def _build_telemetry_source(
    spark: SparkSession, data_dir: str, files_per_delivery: int | None
) -> TelemetryFileSource:
    return TelemetryFileSource(
        spark, table_path(data_dir, TELEMETRY), files_per_delivery
    )


def _aggregate_micro_batch(readings_df: DataFrame, batch_id: int) -> DataFrame:
    totals_df = energy_models.compute_hourly_totals(readings_df)
    return totals_df.withColumn("last_delivery", lit(batch_id).cast("bigint"))


def _with_climate_metrics(totals_df: DataFrame) -> DataFrame:
    return totals_df.select("*", *energy_models.climate_metrics())
