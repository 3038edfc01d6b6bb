"""Idempotent appends and small-file compaction for the streaming staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, regexp_extract

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import day_of, is_on_days
from frostbay.plans.warehouse.staging import STAGED_TELEMETRY
from frostbay.sources.compaction import MAX_FILE_ROWS, compact, compact_if_fragmented
from frostbay.sources.files import list_files
from frostbay.sources.tables import Table
from frostbay.streaming.drops import MicroBatch
from frostbay.workspace import materialize


def stage_micro_batch(table: Table, micro_batch: MicroBatch) -> None:
    """Append a micro-batch unless already committed, and compact the partitions it fragments.

    The table records the highest batch ID it has committed. That mark is committed with the rows
    and survives compaction, so a replay adds no duplicates; it only rewrites its restated days.
    """
    last_batch_id = table.marks().get("delivery", -1)
    staged_df = STAGED_TELEMETRY.rows(micro_batch.readings)
    restated_days = micro_batch.restated_days
    if micro_batch.number <= last_batch_id:
        if not restated_days or micro_batch.number < last_batch_id:
            return
        staged_df = staged_df.where(is_on_days("datetime", restated_days))
    version = table.draft_append(
        staged_df, [table.layout.matching(day=day) for day in restated_days]
    )
    compact_if_fragmented(
        table, table.publish(version, delivery=micro_batch.number).added
    )


def compact_staging(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_FILE_ROWS
) -> DataFrame:
    """Compact each day of staged telemetry into the fewest files and return a daily report.

    `data_dir` is the table's own directory, and its stream must not be running. Each file holds at
    most `max_rows` rows, clustered by room. Partitions that are already compact are not rewritten.
    """
    table = STAGED_TELEMETRY.table(spark, data_dir)
    files_before_df = count_files_per_day(table)
    compact(table, max_rows)
    return build_daily_report(table, files_before_df)


def count_files_per_day(table: Table) -> DataFrame:
    """Return a snapshot of the number of data `files` per `date`."""
    table.recover()
    day = regexp_extract("file", r"/day=([\d-]+)/[^/]*\.parquet$", 1).try_cast("date")
    by_day = list_files(table.spark, [table.path]).groupBy(day.alias("date"))
    return materialize(by_day.agg(count("*").alias("files")))


def build_daily_report(table: Table, files_before_df: DataFrame) -> DataFrame:
    """Return each day's row count, room count, total power, and earlier and current file counts."""
    by_day = table.read().groupBy(day_of("datetime").alias("date"))
    return (
        by_day.agg(
            count("*").alias("row_count"),
            count_distinct(*ROOM_KEY_COLUMNS).alias("rooms"),
            F.sum("w_compressor_kw").alias("power_sum_kw"),
        )
        .join(files_before_df.toDF("date", "files_before"), "date", "left")
        .join(count_files_per_day(table).toDF("date", "files_after"), "date", "left")
        .fillna(0, "files_before")
    )
