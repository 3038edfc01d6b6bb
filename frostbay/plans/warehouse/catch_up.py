"""Incrementally refresh all ten models by detecting changed files in the lake.

The warehouse keeps a manifest of processed raw files and the months each file covers. Comparing
the manifest with the lake's file listing identifies added and removed files, regardless of the
writer, and therefore the months to rebuild. No other month is reprocessed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from frostbay.functions.clock import following_month, is_in_time_ranges
from frostbay.functions.values import sum_or_zero
from frostbay.operators.reshape import union_all
from frostbay.plans.warehouse.build import (
    get_branch_tables,
    build_branch,
    select_control_values,
    build_branch_models,
    get_file_manifest,
    list_months_by_file,
)
from frostbay.sources.files import list_files, literal_path
from frostbay.sources.inputs import empty_input, table_path
from frostbay.sources.schemas import RAW_TABLES, SCHEMAS, TIME_COLUMN
from frostbay.sources.tables import Table, require_consistent_path
from frostbay.workspace import materialize, output_folder, run_concurrently

_REPORT_KEY = ("model", "plant_id", "month")


def catch_up_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the months affected by added, replaced or emptied raw files, across all models.

    Returns each model's row counts per plant and month, before and after the refresh. Models that
    no warehouse run has built yet get a full build.
    """
    root = output_folder(spark, out_dir)
    tasks = [
        partial(_catch_up_branch, spark, data_dir, root, source)
        for source in RAW_TABLES
    ]
    return (
        union_all(run_concurrently(spark, *tasks))
        .groupBy(*_REPORT_KEY)
        .agg(
            sum_or_zero("before").alias("rows_before"),
            sum_or_zero("after").alias("row_count"),
            F.sum("value").alias("control_total"),
        )
    )


def _catch_up_branch(
    spark: SparkSession, lake_dir: str, root: str, source: str
) -> DataFrame:
    """Refresh one raw table's models and return partial `before` and `after` row counts."""
    tables = get_branch_tables(spark, root, source)
    manifest = get_file_manifest(spark, root, source)
    if not manifest.exists() or not all(
        table.is_partitioned() for table in tables.values()
    ):
        counts_before = _count_rows_before(
            {name: table.read() for name, table in tables.items()}
        )
        rebuilt = select_control_values(build_branch(spark, lake_dir, root, source))
        return union_all([counts_before, rebuilt.withColumn("after", lit(1))])

    current_entries, months = _detect_changed_months(
        manifest, require_consistent_path(spark, table_path(lake_dir, source)), source
    )
    counts_before = []
    if months:
        partitions = {
            name: _list_partition_folders(table, months)
            for name, table in tables.items()
        }
        counts_before = [
            _count_rows_before(
                {
                    name: table.read_folders(partitions[name])
                    for name, table in tables.items()
                }
            )
        ]

        def overwrite_partitions(name: str, df: DataFrame) -> DataFrame:
            tables[name].publish(tables[name].draft_merge(df, partitions[name]))
            return tables[name].read_folders(partitions[name])

        _mark_months_pending(manifest, months)
        files = _collect_file_names(current_entries.where(col("month").isin(months)))
        month_ranges = [(month, following_month(month)) for month in months]
        raw = _read(spark, files, source).where(
            is_in_time_ranges(TIME_COLUMN[source], month_ranges)
        )
        build_branch_models(source, raw, overwrite_partitions)
        manifest.replace(current_entries)

    control_values = select_control_values(
        {name: table.read() for name, table in tables.items()}
    )
    count_columns = {
        "before": (~col("month").isin(months)).cast("int"),
        "after": lit(1),
    }
    return union_all([control_values.withColumns(count_columns), *counts_before])


def _detect_changed_months(
    manifest: Table, path: str, source: str
) -> tuple[DataFrame, list[date]]:
    """Return the raw table's current manifest entries and the months of added or removed files."""
    listed = materialize(list_files(manifest.spark, [path]))
    processed = manifest.read()
    unchanged, removed = (
        processed.join(listed, listed.columns, how)
        for how in ("left_semi", "left_anti")
    )
    added = []
    if files := _collect_file_names(
        listed.join(processed, listed.columns, "left_anti")
    ):
        added = [
            materialize(
                list_months_by_file(_read(manifest.spark, files, source), source)
            )
        ]
    months = union_all([removed, *added]).select("month").dropna().distinct().collect()
    return union_all([unchanged, *added]), sorted(month for (month,) in months)


def _mark_months_pending(manifest: Table, months: Sequence[date]) -> None:
    """Append a manifest entry with a null file for each month.

    If this run is interrupted, the next one rebuilds these months regardless of the lake's state.
    """
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in manifest.schema
    ]
    placeholder = manifest.spark.range(1, numPartitions=1).select(*null_columns)
    manifest.append(placeholder.withColumn("month", explode(lit(list(months)))))


def _collect_file_names(files: DataFrame) -> list[str]:
    return sorted(file for (file,) in files.select("file").distinct().collect())


def _read(spark: SparkSession, files: Sequence[str], source: str) -> DataFrame:
    if not files:
        return empty_input(spark, source)
    reader = spark.read.schema(SCHEMAS[source])
    return reader.parquet(*map(literal_path, files), recursiveFileLookup=True)


def _list_partition_folders(table: Table, months: Sequence[date]) -> list[str]:
    """Return the table's daily or monthly partition folders for the given months."""
    (partition_column,), partition_dates = table.layout.partition_by, months
    if partition_column == "day":
        days_in_month = {
            month: (following_month(month) - month).days for month in months
        }
        partition_dates = [
            month + timedelta(offset)
            for month in months
            for offset in range(days_in_month[month])
        ]
    return [table.layout.folder({partition_column: value}) for value in partition_dates]


def _count_rows_before(models: dict[str, DataFrame]) -> DataFrame:
    grouped = select_control_values(models).groupBy(*_REPORT_KEY)
    return materialize(grouped.agg(count("*").alias("before")))
