"""Migrate data from individual sites into the shared lake.

The source files come from many tools and versions, so each is read with its own footer schema.
Columns are matched case-insensitively or by a known legacy name and cast to the target types. A
missing plant or fruit column is filled from the site's defaults. Source files are never modified.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, isnull, length, lit
from pyspark.sql.types import StructField

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import time_bucket_start
from frostbay.operators.reshape import union_all
from frostbay.sources.files import Location, literal_path
from frostbay.sources.footers import StoredColumn, group_files_by_schema
from frostbay.sources.inputs import empty_input
from frostbay.sources.lake import Lake
from frostbay.sources.schemas import RAW_TABLES, SCHEMAS, TIME_COLUMN
from frostbay.sources.tables import bulk_partition_listing
from frostbay.workspace import broadcast_if_small, default_setting, run_concurrently

# Maps current column names to those used by older installations.
LEGACY_COLUMN_NAMES = {"event_ts": "timestamp"}

# Spark read types by Arrow type name prefix. All other types are read as strings.
_NANOSECONDS = "timestamp[ns"
_ARROW_TO_SPARK_TYPES = {
    _NANOSECONDS: "bigint",
    "timestamp": "timestamp_ntz",
    "date": "date",
    "bool": "boolean",
    "int": "bigint",
    "uint64": "decimal(20, 0)",
    "uint": "bigint",
    "float": "float",
    "double": "double",
}


@dataclass(frozen=True)
class Site:
    """An installation's folder, with a default plant and fruit for files without those columns.

    `tables` maps each raw table to import to its relative path. By default, all four are imported
    from folders such as `events` or `events_ext.parquet`, whichever exists.
    """

    folder: str
    plant_id: str | None = None
    fruit_type: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)

    def places(self, spark: SparkSession) -> list[tuple[str, Location]]:
        """Return the name and location of each of the site's raw tables."""
        root = Location.of(spark, self.folder)
        defaults = [(name, root / name.removesuffix("_ext")) for name in RAW_TABLES]
        defaults += [(name, root / f"{name}.parquet") for name in RAW_TABLES]
        configured = [
            (name, Location.of(spark, f"{root.uri}/{path}"))
            for name, path in self.tables.items()
        ]
        locations = configured or [
            (name, location) for name, location in defaults if location.exists()
        ]
        if not locations or not self.tables.keys() <= {*RAW_TABLES}:
            raise ValueError(f"{self.folder} must hold some of {', '.join(RAW_TABLES)}")
        return locations


def import_sites(
    lake: Lake, sites: Sequence[Site], column_aliases: Mapping[str, str] | None = None
) -> None:
    """Import the sites together, replacing the rows previously imported for their plants.

    A site with a fruit type does not affect the plant's other rooms. Rows written by loads or
    merges are kept, and source data is preserved as is, including NaN, wall-clock times and
    duplicates. `column_aliases` maps column names to alternative names in the source files.
    Each table is updated atomically.
    """
    map_site_tables(lake.spark, sites, column_aliases, partial(_import_table, lake))


def map_site_tables(
    spark: SparkSession,
    sites: Sequence[Site],
    column_aliases: Mapping[str, str] | None,
    callback: Callable[[str, DataFrame, Sequence[Site]], Any],
) -> list[Any]:
    """Call `callback` with the name, rows and source sites of each raw table in `sites`.

    Legacy timestamps need a temporary session config, so rows are readable only in the callback.
    """
    sites_by_table = {name: {} for name in RAW_TABLES}
    for site in sites:
        for name, location in site.places(spark):
            sites_by_table[name][location.uri] = site
    aliases = LEGACY_COLUMN_NAMES | dict(column_aliases or {})

    def process_table(name: str) -> Any:
        groups = group_files_by_schema(spark, list(sites_by_table[name])).items()
        dfs = [
            _read_schema_group(spark, name, *group, sites_by_table[name], aliases)
            for group in groups
        ]
        return callback(
            name,
            union_all([empty_input(spark, name), *dfs]),
            [*sites_by_table[name].values()],
        )

    with default_setting(spark, "spark.sql.legacy.parquet.nanosAsLong", "true"):
        with bulk_partition_listing(spark):
            return run_concurrently(
                spark,
                *[
                    partial(process_table, name)
                    for name in sites_by_table
                    if sites_by_table[name]
                ],
            )


def get_import_scope(
    history: DataFrame, sites: Sequence[Site]
) -> tuple[DataFrame, Column]:
    """Return the rooms covered by the import and the join condition that matches rows to them."""
    scope_df = broadcast_if_small(_get_rooms_to_replace(history, sites), row_bytes=100)
    is_in_scope = F.col("plant_id") == F.col("_plant")
    if "fruit_type" in history.columns:
        is_in_scope &= isnull("_fruit") | (F.col("fruit_type") == F.col("_fruit"))
    return scope_df, is_in_scope


def _import_table(
    lake: Lake, name: str, history: DataFrame, sites: Sequence[Site]
) -> None:
    table = lake.traced(name, Lake.monthly_drops)
    if table.drops.exists():
        table.drops.publish(
            table.draft_import(history, *get_import_scope(history, sites))
        )
    else:
        table.drops.replace(history)


def _get_rooms_to_replace(history: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Return the rooms whose history an import replaces. A null `_fruit` means the whole plant."""
    declared_rooms = history.sparkSession.createDataFrame(_build_site_defaults(sites))
    fruit_expr = "fruit_type" if "fruit_type" in history.columns else "NULL"
    return (
        declared_rooms.union(history.selectExpr("plant_id", fruit_expr))
        .distinct()
        .toDF("_plant", "_fruit")
    )


def _read_schema_group(
    spark: SparkSession,
    name: str,
    columns: Sequence[StoredColumn],
    files: Sequence[str],
    sites: Mapping[str, Site],
    column_aliases: Mapping[str, str],
) -> DataFrame:
    """Read files that share a schema and conform them to the schema of raw table `name`."""
    columns_by_name = {column.name.lower(): column for column in columns}
    target_schema = SCHEMAS[name]
    aliases = {col: column_aliases.get(col, col).lower() for col in target_schema.names}
    source_cols = {
        col: columns_by_name.get(col, columns_by_name.get(alias))
        for col, alias in aliases.items()
    }
    if source_cols[TIME_COLUMN[name]] is None:
        raise ValueError(f"{files[0]} has no column for {TIME_COLUMN[name]}")
    read_schema = ", ".join(
        f"`{col.name}` {_get_spark_read_type(col)}"
        for col in source_cols.values()
        if col
    )
    source_df = spark.read.schema(read_schema).parquet(
        *map(literal_path, files), recursiveFileLookup=True
    )

    missing_keys = [
        col
        for col in ROOM_KEY_COLUMNS
        if col in source_cols and source_cols[col] is None
    ]
    cast_cols = [
        _cast_column(source_cols[col.name], col)
        for col in target_schema
        if col.name not in missing_keys
    ]
    if not missing_keys:
        return source_df.select(*cast_cols)
    defaults = _build_site_defaults(
        [_find_site_for_file(file, sites) for file in files]
    ).select(missing_keys)
    if unresolved_keys := [col for col in missing_keys if defaults[col].null_count]:
        raise ValueError(
            f"files like {files[0]} have no {unresolved_keys[0]}, and their site names none"
        )
    defaults_df = spark.createDataFrame(defaults.append_column("file", pa.array(files)))
    df = source_df.select(*cast_cols, F.col("_metadata.file_path").alias("file"))
    return df.join(broadcast_if_small(defaults_df, length("file") + 100), "file").drop(
        "file"
    )


def _get_spark_read_type(column: StoredColumn) -> str:
    matches = (
        spark_type
        for prefix, spark_type in _ARROW_TO_SPARK_TYPES.items()
        if column.kind.startswith(prefix)
    )
    return next(matches, "string")


def _cast_column(source: StoredColumn | None, target: StructField) -> Column:
    value = F.col(f"`{source.name}`") if source else lit(None)
    if source and source.kind.startswith(_NANOSECONDS):
        value = time_bucket_start(call_function("div", value, lit(1000)), 1e-6)
    return value.cast(target.dataType).alias(target.name)


def _find_site_for_file(file: str, sites: Mapping[str, Site]) -> Site:
    path = unquote(file)
    while path and path not in sites:
        path = path.rpartition("/")[0]
    return sites[path]


def _build_site_defaults(sites: Sequence[Site]) -> pa.Table:
    columns = [
        pa.array([getattr(site, name) for site in sites], pa.string())
        for name in ROOM_KEY_COLUMNS
    ]
    return pa.table(columns, list(ROOM_KEY_COLUMNS))
