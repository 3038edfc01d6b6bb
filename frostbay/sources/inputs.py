"""Read input tables at `<data_dir>/<name>.parquet`: a file, or a folder of files or partitions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import DoubleType

from frostbay.functions.clock import is_on_days
from frostbay.sources.files import Location
from frostbay.sources.schemas import BATCHES, LOOKUPS, SCHEMAS, TIME_COLUMN
from frostbay.sources.tables import require_consistent_path

MAX_LOOKUP_BYTES = 4 * 1024 * 1024

_DATE_PARTITION_GLOBS = (
    "date=????-??-??",
    "month=????-??-01",
    "fruit=*/month=????-??-01",
)


class DatePartitions(NamedTuple):
    """A table's partition folders keyed by start date. `unit` is either `date` or `month`."""

    unit: str
    by_start: dict[date, list[str]]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its values exactly as recorded."""
    schema = SCHEMAS[name]
    path = require_consistent_path(spark, table_path(data_dir, name))
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, replacing NaN with null.

    Lookup tables of up to `MAX_LOOKUP_BYTES` on disk get a broadcast hint. Larger ones fall back
    to regular shuffle joins.
    """
    path = require_consistent_path(spark, table_path(data_dir, name))
    df = replace_nan_with_null(spark.read.schema(SCHEMAS[name]).parquet(path), name)
    should_broadcast = (
        name in LOOKUPS and Location.of(spark, path).size_in_bytes() <= MAX_LOOKUP_BYTES
    )
    return broadcast(df) if should_broadcast else df


def read_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_input`, but return an empty DataFrame if the table does not exist."""
    is_present = Location.of(
        spark, require_consistent_path(spark, table_path(data_dir, name))
    ).exists()
    return read_input(spark, data_dir, name) if is_present else empty_input(spark, name)


def read_days(
    spark: SparkSession, data_dir: str, name: str, days: Collection[date]
) -> DataFrame:
    """Like `read_input`, but read only the given days of a raw table.

    In a lake, other partitions are pruned before their files are listed. Batches cannot be
    pruned because they are filtered by arrival time but partitioned by closing time.
    """
    path = require_consistent_path(spark, table_path(data_dir, name))
    partitions = list_date_partitions(spark, path)
    day_filter = is_on_days(TIME_COLUMN[name], days)
    if partitions is None or name == BATCHES:
        return read_input(spark, data_dir, name).where(day_filter)
    start_dates = sorted(
        {day.replace(day=1) if partitions.unit == "month" else day for day in days}
    )
    if not (
        folders := [
            folder
            for start in start_dates
            for folder in partitions.by_start.get(start, ())
        ]
    ):
        return empty_input(spark, name)
    df = spark.read.schema(SCHEMAS[name]).option("basePath", path).parquet(*folders)
    return replace_nan_with_null(
        df.where(col(partitions.unit).isin(start_dates) & day_filter), name
    )


def list_date_partitions(spark: SparkSession, path: str) -> DatePartitions | None:
    """List a table's partitions, or return None unless it is fully partitioned by day or month."""
    root = Location.of(spark, path)
    for pattern in _DATE_PARTITION_GLOBS:
        folders = root.find(pattern)
        visible_glob = "/".join("[^_.]*" for _ in pattern.split("/"))
        if folders and folders == root.find(visible_glob):
            by_start: dict[date, list[str]] = {}
            for folder in folders:
                start = date.fromisoformat(folder.rpartition("=")[2])
                by_start.setdefault(start, []).append((root / folder).uri)
            return DatePartitions(
                "date" if pattern.startswith("date") else "month", by_start
            )
    return None


def empty_input(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of table `name`."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in SCHEMAS[name]
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def replace_nan_with_null(df: DataFrame, name: str) -> DataFrame:
    """Select the schema columns of table `name`, replacing NaN with null.

    Sensors report missing values as either NaN or null. NaN would propagate through sums and
    pass every `>` comparison, because Spark orders it above all numbers.
    """
    return df.selectExpr(
        *[
            (
                f"nanvl({field.name}, NULL) AS {field.name}"
                if isinstance(field.dataType, DoubleType)
                else field.name
            )
            for field in SCHEMAS[name]
        ]
    )
